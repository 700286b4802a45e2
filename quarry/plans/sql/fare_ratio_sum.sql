SELECT VendorID, SUM(CASE WHEN total_amount <> 0 THEN fare_amount / total_amount END) AS ratio_sum
FROM taxi_trips
WHERE VendorID = 2
GROUP BY VendorID
