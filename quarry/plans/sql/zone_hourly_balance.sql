WITH ends AS (
    SELECT PULocationID AS zone, date_trunc('hour', timezone('UTC', tpep_pickup_datetime)) AS hour, 1 AS departures, 0 AS arrivals FROM taxi_trips
    UNION ALL
    SELECT DOLocationID, date_trunc('hour', timezone('UTC', tpep_dropoff_datetime)), 0, 1 FROM taxi_trips
), hourly AS (
    SELECT CAST(zone AS INTEGER) AS zone, hour, CAST(SUM(departures) AS BIGINT) AS departures, CAST(SUM(arrivals) AS BIGINT) AS arrivals
    FROM ends GROUP BY ALL
)
SELECT h.zone, h.hour, h.departures, h.arrivals, h.arrivals - h.departures AS balance,
       (SELECT CAST(SUM(e.arrivals - e.departures) AS BIGINT) FROM hourly e
        WHERE e.zone = h.zone AND e.hour <= h.hour AND e.hour >= date_trunc('day', h.hour)) AS day_balance
FROM hourly h
