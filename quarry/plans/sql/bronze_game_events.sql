SELECT eventName,
       struct_pack(game_keyword := eventParams.game_keyword,
                   app_name := eventParams.app_name,
                   scoreAdjustment := eventParams.scoreAdjustment,
                   platform := eventParams.platform,
                   app_version := eventParams.app_version,
                   device_id := eventParams.device_id,
                   client_event_time := timezone('UTC', eventParams.client_event_time),
                   amount := eventParams.amount) AS eventParams,
       CAST(timezone('UTC', eventParams.client_event_time) AS DATE) AS eventDate
FROM game_events
WHERE eventParams.client_event_time IS NOT NULL
