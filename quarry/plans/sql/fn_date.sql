WITH e AS (
    SELECT eventParams.device_id AS device_id, timezone('UTC', eventParams.client_event_time) AS t
    FROM game_events
    WHERE eventParams.client_event_time IS NOT NULL
)
SELECT device_id, t AS client_event_time, CAST(t AS DATE) AS event_date,
       strftime(t, '%Y-%m') AS month_key,
       CAST(weekofyear(t) AS INTEGER) AS iso_week, CAST(isoyear(t) AS INTEGER) AS iso_week_year,
       CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, CAST(day(t) AS INTEGER) AS day,
       CAST(floor(epoch(t)) AS BIGINT) AS epoch_seconds,
       date_trunc('second', t) AS second_of_event
FROM e
