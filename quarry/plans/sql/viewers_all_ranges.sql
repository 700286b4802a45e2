WITH w AS (
    SELECT DISTINCT distinct_id, CAST(try_strptime(date, '%d-%m-%y') AS DATE) AS d
    FROM viewer_events
    WHERE event = 'Video Watched'
), days AS (
    SELECT DISTINCT d FROM w
)
SELECT lo.d AS lo, hi.d AS hi, COUNT(DISTINCT w.distinct_id) AS viewers
FROM days lo
JOIN days hi ON lo.d <= hi.d
LEFT JOIN w ON w.d BETWEEN lo.d AND hi.d
GROUP BY lo.d, hi.d
