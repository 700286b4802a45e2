WITH {order_tables}, expected AS (
    SELECT strftime(d, '%Y-%m') AS month
    FROM generate_series(TIMESTAMP '2017-01-01', TIMESTAMP '2020-01-01', INTERVAL 1 MONTH) AS t(d)
), present AS (
    SELECT DISTINCT submitted_yyyy_mm AS month FROM all_orders WHERE submitted_yyyy_mm IS NOT NULL
)
SELECT COALESCE(e.month, p.month) AS month, e.month IS NOT NULL AS expected, p.month IS NOT NULL AS present
FROM expected e FULL JOIN present p ON e.month = p.month
