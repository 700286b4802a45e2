WITH {order_tables}
SELECT 'submitted_at' AS column_name, COUNT(*) FILTER (WHERE submitted_at IS NULL) AS violations FROM raw
    UNION ALL SELECT 'order_id' AS column_name, COUNT(*) FILTER (WHERE order_id IS NULL) AS violations FROM raw
    UNION ALL SELECT 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id IS NULL) AS violations FROM raw
    UNION ALL SELECT 'sales_rep_id' AS column_name, COUNT(*) FILTER (WHERE sales_rep_id IS NULL) AS violations FROM raw
    UNION ALL SELECT 'sales_rep_ssn' AS column_name, COUNT(*) FILTER (WHERE sales_rep_ssn IS NULL) AS violations FROM raw
    UNION ALL SELECT 'sales_rep_first_name' AS column_name, COUNT(*) FILTER (WHERE sales_rep_first_name IS NULL) AS violations FROM raw
    UNION ALL SELECT 'sales_rep_last_name' AS column_name, COUNT(*) FILTER (WHERE sales_rep_last_name IS NULL) AS violations FROM raw
    UNION ALL SELECT 'sales_rep_address' AS column_name, COUNT(*) FILTER (WHERE sales_rep_address IS NULL) AS violations FROM raw
    UNION ALL SELECT 'sales_rep_city' AS column_name, COUNT(*) FILTER (WHERE sales_rep_city IS NULL) AS violations FROM raw
    UNION ALL SELECT 'sales_rep_state' AS column_name, COUNT(*) FILTER (WHERE sales_rep_state IS NULL) AS violations FROM raw
    UNION ALL SELECT 'sales_rep_zip' AS column_name, COUNT(*) FILTER (WHERE sales_rep_zip IS NULL) AS violations FROM raw
    UNION ALL SELECT 'shipping_address_attention' AS column_name, COUNT(*) FILTER (WHERE shipping_address_attention IS NULL) AS violations FROM raw
    UNION ALL SELECT 'shipping_address_address' AS column_name, COUNT(*) FILTER (WHERE shipping_address_address IS NULL) AS violations FROM raw
    UNION ALL SELECT 'shipping_address_city' AS column_name, COUNT(*) FILTER (WHERE shipping_address_city IS NULL) AS violations FROM raw
    UNION ALL SELECT 'shipping_address_state' AS column_name, COUNT(*) FILTER (WHERE shipping_address_state IS NULL) AS violations FROM raw
    UNION ALL SELECT 'shipping_address_zip' AS column_name, COUNT(*) FILTER (WHERE shipping_address_zip IS NULL) AS violations FROM raw
    UNION ALL SELECT 'product_id' AS column_name, COUNT(*) FILTER (WHERE product_id IS NULL) AS violations FROM raw
    UNION ALL SELECT 'product_quantity' AS column_name, COUNT(*) FILTER (WHERE product_quantity IS NULL) AS violations FROM raw
    UNION ALL SELECT 'product_sold_price' AS column_name, COUNT(*) FILTER (WHERE product_sold_price IS NULL) AS violations FROM raw
