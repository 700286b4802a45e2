WITH {flight_tables}
SELECT * FROM fares
