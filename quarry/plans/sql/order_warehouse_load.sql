WITH {order_tables}
SELECT 'sales_reps' AS table_name, (SELECT COUNT(*) FROM sales_reps) AS row_count
UNION ALL SELECT 'orders', (SELECT COUNT(*) FROM batch_orders) + (SELECT COUNT(*) FROM stream_orders)
UNION ALL SELECT 'line_items', (SELECT COUNT(*) FROM batch_line_items) + (SELECT COUNT(*) FROM stream_line_items)
UNION ALL SELECT 'products', (SELECT COUNT(*) FROM products)
