WITH active AS (
    SELECT eventParams.device_id AS device_id,
           CAST(date_trunc('week', CAST(timezone('UTC', eventParams.client_event_time) AS DATE)) AS DATE) AS week
    FROM game_events
    WHERE eventParams.client_event_time IS NOT NULL AND eventParams.device_id IS NOT NULL
), cohorts AS (
    SELECT device_id, MIN(week) AS cohort_week FROM active GROUP BY device_id
), sizes AS (
    SELECT cohort_week, COUNT(*) AS size FROM cohorts GROUP BY cohort_week
)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) // 7 AS INTEGER) AS weeks_later, COUNT(DISTINCT device_id) AS devices,
       COUNT(DISTINCT device_id) / ANY_VALUE(s.size) AS share
FROM active a JOIN cohorts c USING (device_id) JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY 1, 2
