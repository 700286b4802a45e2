SELECT PULocationID, DOLocationID, CAST(SUM(passenger_count) AS BIGINT) AS total_passengers
FROM taxi_trips
GROUP BY PULocationID, DOLocationID
