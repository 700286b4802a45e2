SELECT PULocationID,
       date_trunc('hour', timezone('UTC', tpep_pickup_datetime)) AS pickup_hour,
       COUNT(*) AS trips,
       CAST(SUM(passenger_count) AS BIGINT) AS passengers,
       SUM(total_amount) AS takings,
       AVG(trip_distance) AS avg_distance
FROM taxi_trips
GROUP BY ALL
