SELECT VendorID,
       CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS pickup_date,
       COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS dropoff_before_pickup,
       COUNT(*) FILTER (WHERE total_amount < 0) AS negative_total,
       COUNT(*) FILTER (WHERE total_amount = 0) AS zero_total,
       COUNT(*) FILTER (WHERE passenger_count = 0) AS no_passengers,
       COUNT(*) FILTER (WHERE timezone('UTC', tpep_pickup_datetime) < TIMESTAMP '2021-01-01'
                           OR timezone('UTC', tpep_pickup_datetime) >= TIMESTAMP '2021-02-01') AS outside_period
FROM taxi_trips
GROUP BY 1, 2
