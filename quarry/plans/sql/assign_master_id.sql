SELECT record_id, MIN(record_id) OVER (PARTITION BY name, address) AS master_id
FROM customer_records
