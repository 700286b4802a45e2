SELECT VendorID, timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime,
       total_amount - mta_tax - tip_amount AS net_amount,
       CASE WHEN trip_distance <> 0 THEN fare_amount / trip_distance END AS fare_per_mile,
       CASE WHEN total_amount <> 0 THEN fare_amount / total_amount END AS fare_share,
       CAST(TRUNC(fare_amount * 100) AS BIGINT) AS fare_cents
FROM taxi_trips
