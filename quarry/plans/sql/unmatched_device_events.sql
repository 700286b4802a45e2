SELECT eventParams.device_id AS device_id,
       COUNT(*) AS events,
       MIN(timezone('UTC', eventParams.client_event_time)) AS first_seen,
       MAX(timezone('UTC', eventParams.client_event_time)) AS last_seen
FROM game_events g
WHERE eventParams.client_event_time IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM device_lookup l WHERE l.device_id = g.eventParams.device_id)
GROUP BY 1
