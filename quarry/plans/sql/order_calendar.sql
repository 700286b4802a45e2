WITH {order_tables}, span AS (
    SELECT CAST(MIN(submitted_at) AS DATE) AS s, CAST(MAX(submitted_at) AS DATE) AS e FROM counted_orders
), days AS (
    SELECT s, CAST(d AS DATE) AS d FROM span, generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
)
SELECT CAST(d - s AS INTEGER) AS date_id, d AS date,
       strftime(d, '%Y') AS year, strftime(d, '%m') AS month, strftime(d, '%d') AS day
FROM days
