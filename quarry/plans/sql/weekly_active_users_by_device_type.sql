SELECT CAST(weekofyear(timezone('UTC', g.eventParams.client_event_time)) AS INTEGER) AS week,
       l.deviceType,
       COUNT(DISTINCT g.eventParams.device_id) AS WAU
FROM game_events g
JOIN device_lookup l ON g.eventParams.device_id = l.device_id
WHERE g.eventParams.client_event_time IS NOT NULL
GROUP BY 1, 2
