SELECT payment_type, COUNT(*) AS count
FROM taxi_trips
GROUP BY payment_type
