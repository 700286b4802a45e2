WITH {flight_tables}
SELECT 'travellers' AS table_name, (SELECT COUNT(*) FROM travellers) AS row_count, CAST(0 AS BIGINT) AS bad_bookings
UNION ALL SELECT 'segments', (SELECT COUNT(*) FROM segments),
       (SELECT COUNT(*) FROM flight_bookings WHERE bookjson IS NULL OR NOT json_valid(bookjson) OR json_type(bookjson) <> 'ARRAY')
UNION ALL SELECT 'baggage', (SELECT COUNT(*) FROM baggage), 0
UNION ALL SELECT 'meals', (SELECT COUNT(*) FROM meals), 0
UNION ALL SELECT 'fares', (SELECT COUNT(*) FROM fares), 0
UNION ALL SELECT 'taxes', (SELECT COUNT(*) FROM taxes), 0
