WITH base AS (
    SELECT file_name, body,
           TRY_CAST(regexp_extract(file_name, '(\d{4}-\d{2}-\d{2})', 1) AS DATE) AS arrival_date
    FROM order_json
), docs AS (
    SELECT file_name,
           json_extract_string(body, '$.orderId') AS order_id,
           CAST(timezone('UTC', TRY_CAST(json_extract_string(body, '$.submittedAt') AS TIMESTAMPTZ)) AS DATE) AS submitted
    FROM base
    WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), r AS (
    SELECT b.arrival_date, d.file_name IS NOT NULL AS valid, d.submitted,
           CASE WHEN d.order_id IS NOT NULL
                THEN ROW_NUMBER() OVER (PARTITION BY d.order_id ORDER BY d.file_name) > 1 END AS copy
    FROM base b LEFT JOIN docs d ON b.file_name = d.file_name
)
SELECT arrival_date,
       COUNT(*) AS files,
       COUNT(*) FILTER (WHERE NOT valid) AS invalid,
       COUNT(*) FILTER (WHERE valid) AS orders,
       COUNT(*) FILTER (WHERE copy) AS resent,
       COUNT(*) FILTER (WHERE valid AND date_trunc('month', submitted) < date_trunc('month', arrival_date)) AS late
FROM r
GROUP BY arrival_date
