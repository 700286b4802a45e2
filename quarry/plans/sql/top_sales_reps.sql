WITH {order_tables}
SELECT sales_rep_id, sales_rep_first_name, sales_rep_last_name,
       CAST(SUM((product_sold_price - price) * product_quantity) AS DECIMAL(38,2)) AS total_profit
FROM star
GROUP BY ALL
ORDER BY total_profit DESC NULLS LAST, sales_rep_id, sales_rep_first_name, sales_rep_last_name
LIMIT 1
