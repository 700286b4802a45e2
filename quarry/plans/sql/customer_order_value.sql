WITH {order_tables}, bought AS (
    SELECT customer_id, SUM(product_quantity) AS units, SUM(product_sold_price * product_quantity) AS spend
    FROM (SELECT DISTINCT customer_id, order_id FROM all_orders) JOIN order_lines USING (order_id)
    GROUP BY customer_id
)
SELECT o.customer_id, COUNT(DISTINCT order_id) AS orders, MIN(submitted_at) AS first_order, MAX(submitted_at) AS last_order,
       CAST((SELECT CAST(MAX(submitted_at) AS DATE) FROM all_orders) - CAST(MAX(submitted_at) AS DATE) AS INTEGER) AS days_silent,
       CAST(ANY_VALUE(units) AS BIGINT) AS units, CAST(ANY_VALUE(spend) AS DECIMAL(38,2)) AS spend
FROM all_orders o LEFT JOIN bought b ON o.customer_id = b.customer_id
WHERE o.customer_id IS NOT NULL
GROUP BY o.customer_id
