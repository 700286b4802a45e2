SELECT name, address, COUNT(*) AS records
FROM customer_records
GROUP BY name, address
HAVING COUNT(*) > 1
