SELECT g.eventParams.device_id AS device_id,
       g.eventName,
       timezone('UTC', g.eventParams.client_event_time) AS client_event_time,
       CAST(timezone('UTC', g.eventParams.client_event_time) AS DATE) AS eventDate,
       l.deviceType
FROM game_events g
JOIN device_lookup l ON g.eventParams.device_id = l.device_id
WHERE g.eventParams.client_event_time IS NOT NULL
