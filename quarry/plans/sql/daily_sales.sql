WITH {order_tables}, span AS (
    SELECT CAST(MIN(submitted_at) AS DATE) AS s, CAST(MAX(submitted_at) AS DATE) AS e FROM counted_orders
), days AS (
    SELECT CAST(d AS DATE) AS day FROM span, generate_series(CAST(s AS TIMESTAMP), CAST(e AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)
), dated AS (
    SELECT order_id, CAST(MIN(submitted_at) AS DATE) AS day FROM counted_orders WHERE order_id IS NOT NULL GROUP BY order_id
), sold AS (
    SELECT day, COUNT(DISTINCT order_id) AS orders, SUM(product_quantity) AS units, SUM(product_sold_price * product_quantity) AS revenue
    FROM dated LEFT JOIN order_lines USING (order_id) GROUP BY day
), filled AS (
    SELECT day, COALESCE(orders, 0) AS orders, CAST(COALESCE(units, 0) AS BIGINT) AS units, CAST(COALESCE(revenue, 0) AS DECIMAL(38,2)) AS revenue
    FROM days LEFT JOIN sold USING (day)
)
SELECT *, AVG(CAST(revenue AS DOUBLE)) OVER (ORDER BY day ROWS 6 PRECEDING) AS revenue_7d FROM filled
