WITH {flight_tables}
SELECT * FROM travellers
