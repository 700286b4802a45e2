ofl AS (
    SELECT file_name, line_no, line,
           CASE WHEN file_name LIKE '%.txt' THEN 'fixed'
                WHEN file_name LIKE '%.csv' AND substr(file_name, 1, 4) = '2018' THEN 'tab'
                WHEN file_name LIKE '%.csv' THEN 'comma' END AS kind
    FROM order_file_lines
), ofl_fields AS (
    SELECT file_name,
           CASE kind
               WHEN 'fixed' THEN [substring(line, 1, 15),
                                substring(line, 16, 40),
                                substring(line, 56, 40),
                                substring(line, 96, 40),
                                substring(line, 136, 15),
                                substring(line, 151, 15),
                                substring(line, 166, 15),
                                substring(line, 181, 40),
                                substring(line, 221, 20),
                                substring(line, 241, 2),
                                substring(line, 243, 5),
                                substring(line, 248, 30),
                                substring(line, 278, 40),
                                substring(line, 318, 20),
                                substring(line, 338, 2),
                                substring(line, 340, 5),
                                substring(line, 345, 40),
                                substring(line, 385, 5),
                                substring(line, 390, 20)]
               WHEN 'tab' THEN string_split(line, chr(9))
               ELSE list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                                   lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                             THEN replace(x[2:-2], '""', '"') ELSE x END)
           END AS f
    FROM ofl
    WHERE kind IS NOT NULL AND NOT (kind <> 'fixed' AND line_no = 1)
), raw AS (
    SELECT CASE WHEN trim(f[1], ' ') IN ('', 'null') THEN NULL ELSE trim(f[1], ' ') END AS submitted_at,
           CASE WHEN trim(f[2], ' ') IN ('', 'null') THEN NULL ELSE trim(f[2], ' ') END AS order_id,
           CASE WHEN trim(f[3], ' ') IN ('', 'null') THEN NULL ELSE trim(f[3], ' ') END AS customer_id,
           CASE WHEN trim(f[4], ' ') IN ('', 'null') THEN NULL ELSE trim(f[4], ' ') END AS sales_rep_id,
           CASE WHEN trim(f[5], ' ') IN ('', 'null') THEN NULL ELSE trim(f[5], ' ') END AS sales_rep_ssn,
           CASE WHEN trim(f[6], ' ') IN ('', 'null') THEN NULL ELSE trim(f[6], ' ') END AS sales_rep_first_name,
           CASE WHEN trim(f[7], ' ') IN ('', 'null') THEN NULL ELSE trim(f[7], ' ') END AS sales_rep_last_name,
           CASE WHEN trim(f[8], ' ') IN ('', 'null') THEN NULL ELSE trim(f[8], ' ') END AS sales_rep_address,
           CASE WHEN trim(f[9], ' ') IN ('', 'null') THEN NULL ELSE trim(f[9], ' ') END AS sales_rep_city,
           CASE WHEN trim(f[10], ' ') IN ('', 'null') THEN NULL ELSE trim(f[10], ' ') END AS sales_rep_state,
           CASE WHEN trim(f[11], ' ') IN ('', 'null') THEN NULL ELSE trim(f[11], ' ') END AS sales_rep_zip,
           CASE WHEN trim(f[12], ' ') IN ('', 'null') THEN NULL ELSE trim(f[12], ' ') END AS shipping_address_attention,
           CASE WHEN trim(f[13], ' ') IN ('', 'null') THEN NULL ELSE trim(f[13], ' ') END AS shipping_address_address,
           CASE WHEN trim(f[14], ' ') IN ('', 'null') THEN NULL ELSE trim(f[14], ' ') END AS shipping_address_city,
           CASE WHEN trim(f[15], ' ') IN ('', 'null') THEN NULL ELSE trim(f[15], ' ') END AS shipping_address_state,
           CASE WHEN trim(f[16], ' ') IN ('', 'null') THEN NULL ELSE trim(f[16], ' ') END AS shipping_address_zip,
           CASE WHEN trim(f[17], ' ') IN ('', 'null') THEN NULL ELSE trim(f[17], ' ') END AS product_id,
           CASE WHEN trim(f[18], ' ') IN ('', 'null') THEN NULL ELSE trim(f[18], ' ') END AS product_quantity,
           CASE WHEN trim(f[19], ' ') IN ('', 'null') THEN NULL ELSE trim(f[19], ' ') END AS product_sold_price,
           file_name AS ingest_file_name
    FROM ofl_fields
), sales_reps AS (
    SELECT sales_rep_id, sales_rep_ssn, sales_rep_first_name, sales_rep_last_name, sales_rep_address,
           sales_rep_city, sales_rep_state, sales_rep_zip,
           bool_or(dash) AS _error_ssn_format, MIN(ingest_file_name) AS ingest_file_name
    FROM (SELECT sales_rep_id, TRY_CAST(replace(sales_rep_ssn, '-', '') AS BIGINT) AS sales_rep_ssn,
                 sales_rep_first_name, sales_rep_last_name, sales_rep_address, sales_rep_city,
                 sales_rep_state, TRY_CAST(sales_rep_zip AS INTEGER) AS sales_rep_zip,
                 COALESCE(contains(sales_rep_ssn, '-'), false) AS dash, ingest_file_name
          FROM raw)
    GROUP BY ALL
), batch_orders AS (
    SELECT submitted_at, strftime(submitted_at, '%Y-%m') AS submitted_yyyy_mm, order_id, customer_id,
           sales_rep_id, shipping_address_attention, shipping_address_address, shipping_address_city,
           shipping_address_state, shipping_address_zip, MIN(ingest_file_name) AS ingest_file_name
    FROM (SELECT timezone('UTC', to_timestamp(TRY_CAST(submitted_at AS BIGINT))) AS submitted_at,
                 order_id, customer_id, sales_rep_id, shipping_address_attention, shipping_address_address,
                 shipping_address_city, shipping_address_state,
                 TRY_CAST(shipping_address_zip AS INTEGER) AS shipping_address_zip, ingest_file_name
          FROM raw)
    GROUP BY ALL
), batch_line_items AS (
    SELECT order_id, product_id, TRY_CAST(product_quantity AS INTEGER) AS product_quantity,
           TRY_CAST(product_sold_price AS DECIMAL(10,2)) AS product_sold_price, ingest_file_name
    FROM raw
), order_docs AS (
    SELECT file_name, body FROM order_json WHERE json_valid(body) AND json_type(body) = 'OBJECT'
), stream_orders AS (
    SELECT submitted_at, strftime(submitted_at, '%Y-%m') AS submitted_yyyy_mm, order_id, customer_id,
           sales_rep_id, shipping_address_attention, shipping_address_address, shipping_address_city,
           shipping_address_state, shipping_address_zip, ingest_file_name
    FROM (SELECT timezone('UTC', TRY_CAST(json_extract_string(body, '$.submittedAt') AS TIMESTAMPTZ)) AS submitted_at,
                 json_extract_string(body, '$.orderId') AS order_id,
                 json_extract_string(body, '$.customerId') AS customer_id,
                 json_extract_string(body, '$.salesRepId') AS sales_rep_id,
                 json_extract_string(body, '$.shippingAddress.attention') AS shipping_address_attention,
                 json_extract_string(body, '$.shippingAddress.address') AS shipping_address_address,
                 json_extract_string(body, '$.shippingAddress.city') AS shipping_address_city,
                 json_extract_string(body, '$.shippingAddress.state') AS shipping_address_state,
                 TRY_CAST(json_extract_string(body, '$.shippingAddress.zip') AS INTEGER) AS shipping_address_zip,
                 file_name AS ingest_file_name
          FROM order_docs)
), stream_line_items AS (
    SELECT json_extract_string(body, '$.orderId') AS order_id,
           json_extract_string(p, '$.productId') AS product_id,
           TRY_CAST(json_extract_string(p, '$.quantity') AS INTEGER) AS product_quantity,
           TRY_CAST(json_extract_string(p, '$.soldPrice') AS DECIMAL(10,2)) AS product_sold_price,
           file_name AS ingest_file_name
    FROM order_docs, unnest(TRY_CAST(json_extract(body, '$.products') AS JSON[])) AS t(p)
), products AS (
    SELECT regexp_extract(x, '<product[^>]*\sproduct_id="([^"]*)"', 1) AS product_id,
           CASE WHEN regexp_matches(x, '<color>') THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(x, '(?s)<color>(.*?)</color>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') END AS color,
           CASE WHEN regexp_matches(x, '<model_name>') THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(x, '(?s)<model_name>(.*?)</model_name>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') END AS model_name,
           CASE WHEN regexp_matches(x, '<model_number>') THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(x, '(?s)<model_number>(.*?)</model_number>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') END AS model_number,
           TRY_CAST(regexp_extract(x, '<price[^>]*\sbase_price="([^"]*)"', 1) AS DOUBLE) AS base_price,
           TRY_CAST(regexp_extract(x, '<price[^>]*\scolor_adj="([^"]*)"', 1) AS DOUBLE) AS color_adj,
           TRY_CAST(regexp_extract(x, '<price[^>]*\ssize_adj="([^"]*)"', 1) AS DOUBLE) AS size_adj,
           TRY_CAST(regexp_extract(x, '(?s)<usd>\s*([^<]*?)\s*</usd>', 1) AS DOUBLE) AS price,
           CASE WHEN regexp_matches(x, '<size>') THEN regexp_replace(replace(replace(replace(replace(replace(regexp_extract(x, '(?s)<size>(.*?)</size>', 1), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '^\s+|\s+$', '', 'g') END AS size
    FROM (SELECT xml AS x FROM product_xml)
    WHERE regexp_matches(x, '(?s)<price[^>]*>.*<usd>\s*[^<\s][^<]*</usd>')
), order_lines AS (
    SELECT order_id, product_id, product_quantity, product_sold_price FROM batch_line_items
    UNION ALL
    SELECT order_id, product_id, product_quantity, product_sold_price FROM stream_line_items
), all_orders AS (
    SELECT * FROM batch_orders UNION ALL SELECT * FROM stream_orders
), star AS (
    SELECT l.order_id, l.product_id, o.sales_rep_id, o.submitted_at, o.submitted_yyyy_mm,
           o.shipping_address_state, l.product_quantity, l.product_sold_price, p.color,
           CAST(p.price AS DECIMAL(10,2)) AS price, r.sales_rep_first_name, r.sales_rep_last_name,
           r._error_ssn_format
    FROM order_lines l
    JOIN all_orders o ON l.order_id = o.order_id
    JOIN (SELECT DISTINCT * FROM products) p ON l.product_id = p.product_id
    JOIN sales_reps r ON o.sales_rep_id = r.sales_rep_id
), counted_orders AS (
    SELECT * FROM all_orders
    WHERE CASE WHEN regexp_matches(ingest_file_name, '\d{4}-\d{2}-\d{2}/')
               THEN CAST(submitted_at AS DATE) BETWEEN CAST(regexp_extract(ingest_file_name, '(\d{4}-\d{2}-\d{2})/', 1) AS DATE) - 366
                                                   AND CAST(regexp_extract(ingest_file_name, '(\d{4}-\d{2}-\d{2})/', 1) AS DATE) + 1
               ELSE CAST(year(submitted_at) AS VARCHAR) = substr(ingest_file_name, 1, 4) END
)
