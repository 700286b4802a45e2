WITH {order_tables}
SELECT *, CAST(NULL AS TIMESTAMP) AS ingested_at FROM batch_line_items
