WITH recent AS (
    SELECT PULocationID, CAST(COALESCE(SUM(passenger_count), 0) AS BIGINT) AS passengers
    FROM taxi_trips
    WHERE tpep_pickup_datetime > (SELECT MAX(tpep_pickup_datetime) FROM taxi_trips) - INTERVAL 10 SECOND
      AND tpep_pickup_datetime <= (SELECT MAX(tpep_pickup_datetime) FROM taxi_trips)
    GROUP BY PULocationID
)
SELECT PULocationID, passengers,
       CAST(ROW_NUMBER() OVER (ORDER BY passengers DESC, PULocationID) AS INTEGER) AS rank
FROM recent
