WITH {order_tables}, csv_fields AS (SELECT f FROM ofl_fields WHERE file_name LIKE '%.csv')
SELECT 'padded' AS "check", 'submitted_at' AS column_name, COUNT(*) FILTER (WHERE f[1] <> trim(f[1], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'order_id' AS column_name, COUNT(*) FILTER (WHERE f[2] <> trim(f[2], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'customer_id' AS column_name, COUNT(*) FILTER (WHERE f[3] <> trim(f[3], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'sales_rep_id' AS column_name, COUNT(*) FILTER (WHERE f[4] <> trim(f[4], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'sales_rep_ssn' AS column_name, COUNT(*) FILTER (WHERE f[5] <> trim(f[5], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'sales_rep_first_name' AS column_name, COUNT(*) FILTER (WHERE f[6] <> trim(f[6], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'sales_rep_last_name' AS column_name, COUNT(*) FILTER (WHERE f[7] <> trim(f[7], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'sales_rep_address' AS column_name, COUNT(*) FILTER (WHERE f[8] <> trim(f[8], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'sales_rep_city' AS column_name, COUNT(*) FILTER (WHERE f[9] <> trim(f[9], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'sales_rep_state' AS column_name, COUNT(*) FILTER (WHERE f[10] <> trim(f[10], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'sales_rep_zip' AS column_name, COUNT(*) FILTER (WHERE f[11] <> trim(f[11], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'shipping_address_attention' AS column_name, COUNT(*) FILTER (WHERE f[12] <> trim(f[12], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'shipping_address_address' AS column_name, COUNT(*) FILTER (WHERE f[13] <> trim(f[13], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'shipping_address_city' AS column_name, COUNT(*) FILTER (WHERE f[14] <> trim(f[14], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'shipping_address_state' AS column_name, COUNT(*) FILTER (WHERE f[15] <> trim(f[15], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'shipping_address_zip' AS column_name, COUNT(*) FILTER (WHERE f[16] <> trim(f[16], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'product_id' AS column_name, COUNT(*) FILTER (WHERE f[17] <> trim(f[17], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'product_quantity' AS column_name, COUNT(*) FILTER (WHERE f[18] <> trim(f[18], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'padded' AS "check", 'product_sold_price' AS column_name, COUNT(*) FILTER (WHERE f[19] <> trim(f[19], ' ')) AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'submitted_at' AS column_name, COUNT(*) FILTER (WHERE f[1] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'order_id' AS column_name, COUNT(*) FILTER (WHERE f[2] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'customer_id' AS column_name, COUNT(*) FILTER (WHERE f[3] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'sales_rep_id' AS column_name, COUNT(*) FILTER (WHERE f[4] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'sales_rep_ssn' AS column_name, COUNT(*) FILTER (WHERE f[5] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'sales_rep_first_name' AS column_name, COUNT(*) FILTER (WHERE f[6] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'sales_rep_last_name' AS column_name, COUNT(*) FILTER (WHERE f[7] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'sales_rep_address' AS column_name, COUNT(*) FILTER (WHERE f[8] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'sales_rep_city' AS column_name, COUNT(*) FILTER (WHERE f[9] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'sales_rep_state' AS column_name, COUNT(*) FILTER (WHERE f[10] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'sales_rep_zip' AS column_name, COUNT(*) FILTER (WHERE f[11] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'shipping_address_attention' AS column_name, COUNT(*) FILTER (WHERE f[12] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'shipping_address_address' AS column_name, COUNT(*) FILTER (WHERE f[13] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'shipping_address_city' AS column_name, COUNT(*) FILTER (WHERE f[14] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'shipping_address_state' AS column_name, COUNT(*) FILTER (WHERE f[15] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'shipping_address_zip' AS column_name, COUNT(*) FILTER (WHERE f[16] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'product_id' AS column_name, COUNT(*) FILTER (WHERE f[17] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'product_quantity' AS column_name, COUNT(*) FILTER (WHERE f[18] = '') AS violations FROM csv_fields
UNION ALL SELECT 'empty' AS "check", 'product_sold_price' AS column_name, COUNT(*) FILTER (WHERE f[19] = '') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'submitted_at' AS column_name, COUNT(*) FILTER (WHERE f[1] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'order_id' AS column_name, COUNT(*) FILTER (WHERE f[2] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'customer_id' AS column_name, COUNT(*) FILTER (WHERE f[3] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'sales_rep_id' AS column_name, COUNT(*) FILTER (WHERE f[4] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'sales_rep_ssn' AS column_name, COUNT(*) FILTER (WHERE f[5] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'sales_rep_first_name' AS column_name, COUNT(*) FILTER (WHERE f[6] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'sales_rep_last_name' AS column_name, COUNT(*) FILTER (WHERE f[7] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'sales_rep_address' AS column_name, COUNT(*) FILTER (WHERE f[8] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'sales_rep_city' AS column_name, COUNT(*) FILTER (WHERE f[9] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'sales_rep_state' AS column_name, COUNT(*) FILTER (WHERE f[10] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'sales_rep_zip' AS column_name, COUNT(*) FILTER (WHERE f[11] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'shipping_address_attention' AS column_name, COUNT(*) FILTER (WHERE f[12] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'shipping_address_address' AS column_name, COUNT(*) FILTER (WHERE f[13] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'shipping_address_city' AS column_name, COUNT(*) FILTER (WHERE f[14] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'shipping_address_state' AS column_name, COUNT(*) FILTER (WHERE f[15] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'shipping_address_zip' AS column_name, COUNT(*) FILTER (WHERE f[16] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'product_id' AS column_name, COUNT(*) FILTER (WHERE f[17] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'product_quantity' AS column_name, COUNT(*) FILTER (WHERE f[18] = 'null') AS violations FROM csv_fields
UNION ALL SELECT 'null_text' AS "check", 'product_sold_price' AS column_name, COUNT(*) FILTER (WHERE f[19] = 'null') AS violations FROM csv_fields
