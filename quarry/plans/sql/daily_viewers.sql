SELECT CAST(try_strptime(date, '%d-%m-%y') AS DATE) AS date,
       COUNT(DISTINCT distinct_id) AS viewers
FROM viewer_events
WHERE event = 'Video Watched'
GROUP BY 1
ORDER BY 1
