WITH {order_tables}
SELECT * FROM products
