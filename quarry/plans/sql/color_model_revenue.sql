WITH {order_tables}
SELECT p.color, p.model_name,
       CAST(SUM(l.product_quantity) AS BIGINT) AS units,
       CAST(SUM(l.product_sold_price * l.product_quantity) AS DECIMAL(38,2)) AS revenue,
       COUNT(DISTINCT l.order_id) AS orders
FROM order_lines l
JOIN (SELECT DISTINCT * FROM products) p ON l.product_id = p.product_id
GROUP BY p.color, p.model_name
