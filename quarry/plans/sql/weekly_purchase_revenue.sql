SELECT CAST(isoyear(timezone('UTC', eventParams.client_event_time)) AS INTEGER) AS week_year,
       CAST(weekofyear(timezone('UTC', eventParams.client_event_time)) AS INTEGER) AS week,
       COUNT(*) AS purchases,
       SUM(eventParams.amount) AS revenue,
       COUNT(DISTINCT eventParams.device_id) AS payers
FROM game_events
WHERE eventParams.client_event_time IS NOT NULL AND eventName = 'purchase'
GROUP BY 1, 2
