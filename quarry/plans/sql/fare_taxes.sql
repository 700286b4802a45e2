WITH {flight_tables}
SELECT * FROM taxes
