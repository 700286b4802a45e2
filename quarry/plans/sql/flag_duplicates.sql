SELECT record_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY name, address ORDER BY record_id) AS INTEGER) AS row_in_group,
       ROW_NUMBER() OVER (PARTITION BY name, address ORDER BY record_id) > 1 AS is_duplicate
FROM customer_records
