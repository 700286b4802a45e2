SELECT PULocationID, CAST(SUM(passenger_count) AS BIGINT) AS total_passengers
FROM taxi_trips
GROUP BY PULocationID
ORDER BY total_passengers ASC NULLS FIRST, PULocationID
