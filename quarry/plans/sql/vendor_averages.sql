SELECT VendorID,
       COUNT(*) AS trips,
       AVG(fare_amount) AS avg_fare,
       AVG(total_amount) AS avg_total,
       AVG(CASE WHEN total_amount <> 0 THEN fare_amount / total_amount END) AS avg_ratio
FROM taxi_trips
GROUP BY VendorID
