WITH {flight_tables}
SELECT * FROM meals
