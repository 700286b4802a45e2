WITH {order_tables}
SELECT 'padded' AS "check", 'submitted_at' AS column_name, COUNT(*) FILTER (WHERE submitted_at <> trim(submitted_at, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'order_id' AS column_name, COUNT(*) FILTER (WHERE order_id <> trim(order_id, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id <> trim(customer_id, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'sales_rep_id' AS column_name, COUNT(*) FILTER (WHERE sales_rep_id <> trim(sales_rep_id, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'sales_rep_ssn' AS column_name, COUNT(*) FILTER (WHERE sales_rep_ssn <> trim(sales_rep_ssn, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'sales_rep_first_name' AS column_name, COUNT(*) FILTER (WHERE sales_rep_first_name <> trim(sales_rep_first_name, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'sales_rep_last_name' AS column_name, COUNT(*) FILTER (WHERE sales_rep_last_name <> trim(sales_rep_last_name, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'sales_rep_address' AS column_name, COUNT(*) FILTER (WHERE sales_rep_address <> trim(sales_rep_address, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'sales_rep_city' AS column_name, COUNT(*) FILTER (WHERE sales_rep_city <> trim(sales_rep_city, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'sales_rep_state' AS column_name, COUNT(*) FILTER (WHERE sales_rep_state <> trim(sales_rep_state, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'sales_rep_zip' AS column_name, COUNT(*) FILTER (WHERE sales_rep_zip <> trim(sales_rep_zip, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'shipping_address_attention' AS column_name, COUNT(*) FILTER (WHERE shipping_address_attention <> trim(shipping_address_attention, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'shipping_address_address' AS column_name, COUNT(*) FILTER (WHERE shipping_address_address <> trim(shipping_address_address, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'shipping_address_city' AS column_name, COUNT(*) FILTER (WHERE shipping_address_city <> trim(shipping_address_city, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'shipping_address_state' AS column_name, COUNT(*) FILTER (WHERE shipping_address_state <> trim(shipping_address_state, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'shipping_address_zip' AS column_name, COUNT(*) FILTER (WHERE shipping_address_zip <> trim(shipping_address_zip, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'product_id' AS column_name, COUNT(*) FILTER (WHERE product_id <> trim(product_id, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'product_quantity' AS column_name, COUNT(*) FILTER (WHERE product_quantity <> trim(product_quantity, ' ')) AS violations FROM raw
UNION ALL SELECT 'padded' AS "check", 'product_sold_price' AS column_name, COUNT(*) FILTER (WHERE product_sold_price <> trim(product_sold_price, ' ')) AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'submitted_at' AS column_name, COUNT(*) FILTER (WHERE submitted_at = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'order_id' AS column_name, COUNT(*) FILTER (WHERE order_id = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'sales_rep_id' AS column_name, COUNT(*) FILTER (WHERE sales_rep_id = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'sales_rep_ssn' AS column_name, COUNT(*) FILTER (WHERE sales_rep_ssn = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'sales_rep_first_name' AS column_name, COUNT(*) FILTER (WHERE sales_rep_first_name = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'sales_rep_last_name' AS column_name, COUNT(*) FILTER (WHERE sales_rep_last_name = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'sales_rep_address' AS column_name, COUNT(*) FILTER (WHERE sales_rep_address = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'sales_rep_city' AS column_name, COUNT(*) FILTER (WHERE sales_rep_city = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'sales_rep_state' AS column_name, COUNT(*) FILTER (WHERE sales_rep_state = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'sales_rep_zip' AS column_name, COUNT(*) FILTER (WHERE sales_rep_zip = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'shipping_address_attention' AS column_name, COUNT(*) FILTER (WHERE shipping_address_attention = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'shipping_address_address' AS column_name, COUNT(*) FILTER (WHERE shipping_address_address = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'shipping_address_city' AS column_name, COUNT(*) FILTER (WHERE shipping_address_city = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'shipping_address_state' AS column_name, COUNT(*) FILTER (WHERE shipping_address_state = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'shipping_address_zip' AS column_name, COUNT(*) FILTER (WHERE shipping_address_zip = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'product_id' AS column_name, COUNT(*) FILTER (WHERE product_id = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'product_quantity' AS column_name, COUNT(*) FILTER (WHERE product_quantity = '') AS violations FROM raw
UNION ALL SELECT 'empty' AS "check", 'product_sold_price' AS column_name, COUNT(*) FILTER (WHERE product_sold_price = '') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'submitted_at' AS column_name, COUNT(*) FILTER (WHERE submitted_at = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'order_id' AS column_name, COUNT(*) FILTER (WHERE order_id = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'customer_id' AS column_name, COUNT(*) FILTER (WHERE customer_id = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'sales_rep_id' AS column_name, COUNT(*) FILTER (WHERE sales_rep_id = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'sales_rep_ssn' AS column_name, COUNT(*) FILTER (WHERE sales_rep_ssn = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'sales_rep_first_name' AS column_name, COUNT(*) FILTER (WHERE sales_rep_first_name = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'sales_rep_last_name' AS column_name, COUNT(*) FILTER (WHERE sales_rep_last_name = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'sales_rep_address' AS column_name, COUNT(*) FILTER (WHERE sales_rep_address = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'sales_rep_city' AS column_name, COUNT(*) FILTER (WHERE sales_rep_city = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'sales_rep_state' AS column_name, COUNT(*) FILTER (WHERE sales_rep_state = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'sales_rep_zip' AS column_name, COUNT(*) FILTER (WHERE sales_rep_zip = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'shipping_address_attention' AS column_name, COUNT(*) FILTER (WHERE shipping_address_attention = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'shipping_address_address' AS column_name, COUNT(*) FILTER (WHERE shipping_address_address = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'shipping_address_city' AS column_name, COUNT(*) FILTER (WHERE shipping_address_city = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'shipping_address_state' AS column_name, COUNT(*) FILTER (WHERE shipping_address_state = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'shipping_address_zip' AS column_name, COUNT(*) FILTER (WHERE shipping_address_zip = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'product_id' AS column_name, COUNT(*) FILTER (WHERE product_id = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'product_quantity' AS column_name, COUNT(*) FILTER (WHERE product_quantity = 'null') AS violations FROM raw
UNION ALL SELECT 'null_text' AS "check", 'product_sold_price' AS column_name, COUNT(*) FILTER (WHERE product_sold_price = 'null') AS violations FROM raw
UNION ALL SELECT 'length', 'submitted_at', COUNT(*) FILTER (WHERE length(submitted_at) NOT IN (10)) FROM raw
UNION ALL SELECT 'length', 'order_id', COUNT(*) FILTER (WHERE length(order_id) NOT IN (36)) FROM raw
UNION ALL SELECT 'length', 'customer_id', COUNT(*) FILTER (WHERE length(customer_id) NOT IN (36)) FROM raw
UNION ALL SELECT 'length', 'sales_rep_id', COUNT(*) FILTER (WHERE length(sales_rep_id) NOT IN (36)) FROM raw
UNION ALL SELECT 'length', 'product_id', COUNT(*) FILTER (WHERE length(product_id) NOT IN (36)) FROM raw
UNION ALL SELECT 'length', 'sales_rep_ssn', COUNT(*) FILTER (WHERE length(sales_rep_ssn) NOT IN (9, 11)) FROM raw
UNION ALL SELECT 'length', 'sales_rep_state', COUNT(*) FILTER (WHERE length(sales_rep_state) NOT IN (2)) FROM raw
UNION ALL SELECT 'length', 'sales_rep_zip', COUNT(*) FILTER (WHERE length(sales_rep_zip) NOT IN (5)) FROM raw
UNION ALL SELECT 'length', 'shipping_address_zip', COUNT(*) FILTER (WHERE length(shipping_address_zip) NOT IN (5)) FROM raw
UNION ALL SELECT 'null', 'submitted_at', COUNT(*) FILTER (WHERE submitted_at IS NULL) FROM raw
UNION ALL SELECT 'null', 'order_id', COUNT(*) FILTER (WHERE order_id IS NULL) FROM raw
UNION ALL SELECT 'null', 'customer_id', COUNT(*) FILTER (WHERE customer_id IS NULL) FROM raw
UNION ALL SELECT 'null', 'sales_rep_id', COUNT(*) FILTER (WHERE sales_rep_id IS NULL) FROM raw
UNION ALL SELECT 'null', 'sales_rep_ssn', COUNT(*) FILTER (WHERE sales_rep_ssn IS NULL) FROM raw
UNION ALL SELECT 'null', 'sales_rep_first_name', COUNT(*) FILTER (WHERE sales_rep_first_name IS NULL) FROM raw
UNION ALL SELECT 'null', 'sales_rep_last_name', COUNT(*) FILTER (WHERE sales_rep_last_name IS NULL) FROM raw
UNION ALL SELECT 'null', 'sales_rep_address', COUNT(*) FILTER (WHERE sales_rep_address IS NULL) FROM raw
UNION ALL SELECT 'null', 'sales_rep_city', COUNT(*) FILTER (WHERE sales_rep_city IS NULL) FROM raw
UNION ALL SELECT 'null', 'sales_rep_state', COUNT(*) FILTER (WHERE sales_rep_state IS NULL) FROM raw
UNION ALL SELECT 'null', 'sales_rep_zip', COUNT(*) FILTER (WHERE sales_rep_zip IS NULL) FROM raw
UNION ALL SELECT 'null', 'shipping_address_attention', COUNT(*) FILTER (WHERE shipping_address_attention IS NULL) FROM raw
UNION ALL SELECT 'null', 'shipping_address_address', COUNT(*) FILTER (WHERE shipping_address_address IS NULL) FROM raw
UNION ALL SELECT 'null', 'shipping_address_city', COUNT(*) FILTER (WHERE shipping_address_city IS NULL) FROM raw
UNION ALL SELECT 'null', 'shipping_address_state', COUNT(*) FILTER (WHERE shipping_address_state IS NULL) FROM raw
UNION ALL SELECT 'null', 'shipping_address_zip', COUNT(*) FILTER (WHERE shipping_address_zip IS NULL) FROM raw
UNION ALL SELECT 'null', 'product_id', COUNT(*) FILTER (WHERE product_id IS NULL) FROM raw
UNION ALL SELECT 'null', 'product_quantity', COUNT(*) FILTER (WHERE product_quantity IS NULL) FROM raw
UNION ALL SELECT 'null', 'product_sold_price', COUNT(*) FILTER (WHERE product_sold_price IS NULL) FROM raw
UNION ALL SELECT 'lineage', 'submitted_at', COUNT(*) FILTER (WHERE CAST(year(timezone('UTC', to_timestamp(TRY_CAST(submitted_at AS BIGINT)))) AS VARCHAR) <> substr(ingest_file_name, 1, 4)) FROM raw
UNION ALL SELECT 'freshness', 'ingested_at', CAST(0 AS BIGINT)
