WITH p AS (
    SELECT DISTINCT distinct_id, CAST(try_strptime(date, '%d-%m-%y') AS DATE) AS d
    FROM viewer_events
    WHERE event = 'Video Watched' AND distinct_id IS NOT NULL
), n AS (
    SELECT d, LEAD(d) OVER (PARTITION BY distinct_id ORDER BY d) AS nxt FROM p
)
SELECT d AS date, COUNT(*) AS viewers,
       COUNT(*) FILTER (WHERE nxt - d <= 7) AS returning,
       CAST(COUNT(*) FILTER (WHERE nxt - d <= 7) AS DOUBLE) / COUNT(*) AS retention
FROM n
GROUP BY d
