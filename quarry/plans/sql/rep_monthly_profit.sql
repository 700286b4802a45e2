WITH {order_tables}
SELECT sales_rep_id, submitted_yyyy_mm,
       CAST(SUM(product_quantity) AS BIGINT) AS units,
       CAST(SUM(product_sold_price * product_quantity) AS DECIMAL(38,2)) AS revenue,
       CAST(SUM((product_sold_price - price) * product_quantity) AS DECIMAL(38,2)) AS profit
FROM star
GROUP BY sales_rep_id, submitted_yyyy_mm
