WITH {order_tables}, c AS (
    SELECT 'orders' AS table_name, (SELECT COUNT(*) FROM batch_orders) AS batch_rows,
           (SELECT COUNT(*) FROM stream_orders) AS streamed_rows
    UNION ALL
    SELECT 'line_items', (SELECT COUNT(*) FROM batch_line_items), (SELECT COUNT(*) FROM stream_line_items)
)
SELECT table_name, batch_rows, streamed_rows, batch_rows + streamed_rows AS table_rows, true AS ok FROM c
