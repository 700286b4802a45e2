WITH per_second AS (
    SELECT payment_type,
           date_trunc('second', timezone('UTC', tpep_pickup_datetime)) AS pickup_second,
           COUNT(*) AS n
    FROM taxi_trips
    GROUP BY ALL
)
SELECT a.payment_type, a.pickup_second, CAST(SUM(b.n) AS BIGINT) AS trips_60s
FROM per_second a
JOIN per_second b
  ON a.payment_type IS NOT DISTINCT FROM b.payment_type
 AND b.pickup_second BETWEEN a.pickup_second - INTERVAL 59 SECOND AND a.pickup_second
GROUP BY a.payment_type, a.pickup_second
