SELECT CAST(timezone('UTC', eventParams.client_event_time) AS DATE) AS eventDate,
       eventName,
       COUNT(*) AS events,
       COUNT(DISTINCT eventParams.device_id) AS devices
FROM game_events
WHERE eventParams.client_event_time IS NOT NULL
GROUP BY 1, 2
