WITH {order_tables}, baskets AS (
    SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL
), sold AS (
    SELECT product_id, COUNT(*) AS orders FROM baskets GROUP BY product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together,
       ANY_VALUE(sa.orders) AS orders_a, ANY_VALUE(sb.orders) AS orders_b,
       COUNT(*) * (SELECT COUNT(DISTINCT order_id) FROM baskets) / (ANY_VALUE(sa.orders) * ANY_VALUE(sb.orders)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sold sa ON sa.product_id = a.product_id JOIN sold sb ON sb.product_id = b.product_id
GROUP BY 1, 2
