WITH {flight_tables}
SELECT booking_id, pax_pos, replace(first_name, '-', ' ') AS first_name, replace(last_name, '-', ' ') AS last_name FROM travellers
