WITH {order_tables}
SELECT column_name, violations FROM (
    SELECT 'submitted_at' AS column_name, COUNT(*) FILTER (WHERE length(submitted_at) NOT IN (10)) AS violations, 1 AS o FROM raw
    UNION ALL SELECT 'order_id', COUNT(*) FILTER (WHERE length(order_id) NOT IN (36)), 2 FROM raw
    UNION ALL SELECT 'customer_id', COUNT(*) FILTER (WHERE length(customer_id) NOT IN (36)), 3 FROM raw
    UNION ALL SELECT 'sales_rep_id', COUNT(*) FILTER (WHERE length(sales_rep_id) NOT IN (36)), 4 FROM raw
    UNION ALL SELECT 'product_id', COUNT(*) FILTER (WHERE length(product_id) NOT IN (36)), 5 FROM raw
    UNION ALL SELECT 'sales_rep_ssn', COUNT(*) FILTER (WHERE length(sales_rep_ssn) NOT IN (9, 11)), 6 FROM raw
    UNION ALL SELECT 'sales_rep_state', COUNT(*) FILTER (WHERE length(sales_rep_state) NOT IN (2)), 7 FROM raw
    UNION ALL SELECT 'sales_rep_zip', COUNT(*) FILTER (WHERE length(sales_rep_zip) NOT IN (5)), 8 FROM raw
    UNION ALL SELECT 'shipping_address_zip', COUNT(*) FILTER (WHERE length(shipping_address_zip) NOT IN (5)), 9 FROM raw
) ORDER BY o
