SELECT COUNT(DISTINCT distinct_id) AS viewers
FROM viewer_events
WHERE event = 'Video Watched'
  AND CAST(try_strptime(date, '%d-%m-%y') AS DATE) BETWEEN DATE '2020-10-02' AND DATE '2020-10-09'
