SELECT * REPLACE (timezone('UTC', tpep_pickup_datetime) AS tpep_pickup_datetime,
                  timezone('UTC', tpep_dropoff_datetime) AS tpep_dropoff_datetime),
       fare_amount + extra + mta_tax + tip_amount + tolls_amount + improvement_surcharge + total_amount AS Revenue
FROM taxi_trips
