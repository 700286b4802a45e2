WITH m AS (
    SELECT enqueued_time, decode(body) AS s FROM bus_messages
), n AS (
    SELECT enqueued_time,
           CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT'
                     AND json_type(s, '$.Random_Number') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(s, '$.Random_Number') AS INTEGER) END AS Random_Number
    FROM m
)
SELECT time_bucket(INTERVAL 1 MINUTE, timezone('UTC', enqueued_time)) AS window_start,
       COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE Random_Number > 80) AS high,
       CAST(COUNT(*) FILTER (WHERE Random_Number > 80) AS DOUBLE) / COUNT(*) AS high_share
FROM n
GROUP BY 1
