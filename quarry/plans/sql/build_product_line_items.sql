WITH {order_tables}
SELECT l.order_id, l.product_id, l.product_quantity, l.product_sold_price,
       p.color, p.model_name, p.model_number,
       CAST(p.base_price AS DECIMAL(10,2)) AS base_price,
       CAST(p.color_adj AS DECIMAL(10,1)) AS color_adj,
       CAST(p.size_adj AS DECIMAL(10,2)) AS size_adj,
       CAST(p.price AS DECIMAL(10,2)) AS price,
       p.size
FROM batch_line_items l
JOIN (SELECT DISTINCT * FROM products) p ON l.product_id = p.product_id
