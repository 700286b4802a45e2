WITH {order_tables}
SELECT CAST(SUM(product_sold_price) AS DOUBLE) / COUNT(product_sold_price) AS avg_price,
       MIN(product_sold_price) AS min_price,
       MAX(product_sold_price) AS max_price
FROM star
WHERE color = 'green' AND shipping_address_state = 'NC' AND _error_ssn_format
