SELECT VendorID, timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime,
       passenger_count, trip_distance
FROM taxi_trips
WHERE total_amount = (SELECT MAX(total_amount) FROM taxi_trips)
