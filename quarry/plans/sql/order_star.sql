WITH {order_tables}
SELECT * FROM star
