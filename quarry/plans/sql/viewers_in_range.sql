WITH w AS (
    SELECT distinct_id, CAST(try_strptime(date, '%d-%m-%y') AS DATE) AS d
    FROM viewer_events
    WHERE event = 'Video Watched'
)
SELECT distinct_id, MIN(d) AS first_date, COUNT(*) AS events
FROM w
WHERE d BETWEEN DATE '2020-10-01' AND DATE '2020-10-02' AND distinct_id IS NOT NULL
GROUP BY distinct_id
