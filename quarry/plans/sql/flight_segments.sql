WITH {flight_tables}
SELECT * FROM segments
