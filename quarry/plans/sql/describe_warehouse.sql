SELECT * FROM (VALUES
    ('sales_reps', 'sales_rep_id', 'string', false),
    ('sales_reps', 'sales_rep_ssn', 'bigint', false),
    ('sales_reps', 'sales_rep_first_name', 'string', false),
    ('sales_reps', 'sales_rep_last_name', 'string', false),
    ('sales_reps', 'sales_rep_address', 'string', false),
    ('sales_reps', 'sales_rep_city', 'string', false),
    ('sales_reps', 'sales_rep_state', 'string', false),
    ('sales_reps', 'sales_rep_zip', 'int', false),
    ('sales_reps', '_error_ssn_format', 'boolean', false),
    ('sales_reps', 'ingest_file_name', 'string', false),
    ('sales_reps', 'ingested_at', 'timestamp', false),
    ('orders', 'submitted_at', 'timestamp', false),
    ('orders', 'submitted_yyyy_mm', 'string', true),
    ('orders', 'order_id', 'string', false),
    ('orders', 'customer_id', 'string', false),
    ('orders', 'sales_rep_id', 'string', false),
    ('orders', 'shipping_address_attention', 'string', false),
    ('orders', 'shipping_address_address', 'string', false),
    ('orders', 'shipping_address_city', 'string', false),
    ('orders', 'shipping_address_state', 'string', false),
    ('orders', 'shipping_address_zip', 'int', false),
    ('orders', 'ingest_file_name', 'string', false),
    ('orders', 'ingested_at', 'timestamp', false),
    ('line_items', 'order_id', 'string', false),
    ('line_items', 'product_id', 'string', false),
    ('line_items', 'product_quantity', 'int', false),
    ('line_items', 'product_sold_price', 'decimal(10,2)', false),
    ('line_items', 'ingest_file_name', 'string', false),
    ('line_items', 'ingested_at', 'timestamp', false),
    ('products', 'product_id', 'string', false),
    ('products', 'color', 'string', false),
    ('products', 'model_name', 'string', false),
    ('products', 'model_number', 'string', false),
    ('products', 'base_price', 'double', false),
    ('products', 'color_adj', 'double', false),
    ('products', 'size_adj', 'double', false),
    ('products', 'price', 'double', false),
    ('products', 'size', 'string', false),
    ('product_line_items', 'order_id', 'string', false),
    ('product_line_items', 'product_id', 'string', false),
    ('product_line_items', 'product_quantity', 'int', false),
    ('product_line_items', 'product_sold_price', 'decimal(10,2)', false),
    ('product_line_items', 'color', 'string', false),
    ('product_line_items', 'model_name', 'string', false),
    ('product_line_items', 'model_number', 'string', false),
    ('product_line_items', 'base_price', 'decimal(10,2)', false),
    ('product_line_items', 'color_adj', 'decimal(10,1)', false),
    ('product_line_items', 'size_adj', 'decimal(10,2)', false),
    ('product_line_items', 'price', 'decimal(10,2)', false),
    ('product_line_items', 'size', 'string', false)
) AS t(table_name, column_name, data_type, is_partition)
