WITH {order_tables}
SELECT submitted_at, order_id, customer_id, sales_rep_id, sales_rep_ssn, sales_rep_first_name, sales_rep_last_name, sales_rep_address, sales_rep_city, sales_rep_state, sales_rep_zip, shipping_address_attention, shipping_address_address, shipping_address_city, shipping_address_state, shipping_address_zip, product_id, product_quantity, product_sold_price, ingest_file_name, CAST(NULL AS TIMESTAMP) AS ingested_at
FROM raw
