WITH {flight_tables}
SELECT * FROM baggage
