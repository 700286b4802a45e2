WITH per_day AS (
    SELECT CAST(timezone('UTC', tpep_pickup_datetime) AS DATE) AS pickup_date, VendorID,
           SUM(total_amount) AS revenue,
           CAST(SUM(passenger_count) AS BIGINT) AS passengers,
           SUM(trip_distance) AS distance
    FROM taxi_trips
    WHERE VendorID IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY pickup_date ORDER BY revenue DESC, VendorID) AS rn
    FROM per_day
)
SELECT pickup_date, CAST(rn AS INTEGER) AS rank, VendorID, revenue, passengers, distance
FROM ranked
WHERE rn <= 2
