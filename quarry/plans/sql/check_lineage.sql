WITH {order_tables}
SELECT ingest_file_name, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE CAST(year(timezone('UTC', to_timestamp(TRY_CAST(submitted_at AS BIGINT)))) AS VARCHAR)
                              <> substr(ingest_file_name, 1, 4)) AS violations
FROM raw
GROUP BY ingest_file_name
