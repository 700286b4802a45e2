SELECT PULocationID, DOLocationID, CAST(SUM(passenger_count) AS BIGINT) AS total_passengers
FROM taxi_trips
GROUP BY PULocationID, DOLocationID
HAVING SUM(passenger_count) IS NOT NULL
ORDER BY total_passengers DESC, PULocationID, DOLocationID
LIMIT 1
