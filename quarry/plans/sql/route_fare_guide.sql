WITH paid AS (
    SELECT PULocationID, DOLocationID, total_amount AS total,
           (epoch_us(tpep_dropoff_datetime) - epoch_us(tpep_pickup_datetime)) / 60e6 AS minutes
    FROM taxi_trips
    WHERE total_amount > 0 AND NOT isnan(total_amount) AND tpep_dropoff_datetime > tpep_pickup_datetime
), ranked AS (
    SELECT *, COUNT(*) OVER route AS trips,
           row_number() OVER (PARTITION BY PULocationID, DOLocationID ORDER BY total) AS by_total,
           row_number() OVER (PARTITION BY PULocationID, DOLocationID ORDER BY minutes) AS by_minutes
    FROM paid WINDOW route AS (PARTITION BY PULocationID, DOLocationID)
)
SELECT PULocationID, DOLocationID, COUNT(*) AS trips,
       MIN(total) FILTER (WHERE by_total * 10 >= trips) AS total_low,
       MIN(total) FILTER (WHERE by_total * 2 >= trips) AS total_median,
       MIN(total) FILTER (WHERE by_total * 10 >= trips * 9) AS total_high,
       MIN(minutes) FILTER (WHERE by_minutes * 2 >= trips) AS minutes_median
FROM ranked GROUP BY PULocationID, DOLocationID
