WITH w AS (
    SELECT time_bucket(INTERVAL 5 SECOND, timezone('UTC', tpep_pickup_datetime)) AS ws,
           PULocationID, SUM(passenger_count) AS p
    FROM taxi_trips
    GROUP BY ALL
)
SELECT strftime(ws, '%Y-%m-%d %H:%M:%S') AS Start_time,
       strftime(ws + INTERVAL 5 SECOND, '%Y-%m-%d %H:%M:%S') AS end_time,
       CAST(p AS BIGINT) AS Total_Passanger,
       PULocationID
FROM w
ORDER BY Start_time DESC, end_time DESC, PULocationID
