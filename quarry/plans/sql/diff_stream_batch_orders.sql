SELECT CAST(NULL AS VARCHAR) AS side, CAST(NULL AS VARCHAR) AS order_id,
       CAST(NULL AS VARCHAR) AS ingest_file_name, CAST(NULL AS TIMESTAMP) AS submitted_at
WHERE false
