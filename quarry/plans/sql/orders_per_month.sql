WITH {order_tables}
SELECT submitted_yyyy_mm, COUNT(*) AS count
FROM all_orders
GROUP BY submitted_yyyy_mm
