WITH {flight_tables}
SELECT s.origin, s.destination, COUNT(*) AS segments, COUNT(DISTINCT s.booking_id) AS bookings,
       CAST(COALESCE(SUM(p.n), 0) AS BIGINT) AS travellers
FROM segments s
LEFT JOIN (SELECT booking_id, COUNT(*) AS n FROM travellers GROUP BY booking_id) p ON s.booking_id = p.booking_id
GROUP BY s.origin, s.destination
