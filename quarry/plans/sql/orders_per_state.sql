WITH {order_tables}
SELECT shipping_address_state, COUNT(*) AS count
FROM all_orders
GROUP BY shipping_address_state
ORDER BY count DESC, shipping_address_state ASC NULLS LAST
