WITH {order_tables}
SELECT 'color_adj' AS column_name, MIN(color_adj) AS min_value, MAX(color_adj) AS max_value,
       1.0::DOUBLE AS expected_min, 1.1::DOUBLE AS expected_max,
       COALESCE(MIN(color_adj) = 1.0 AND MAX(color_adj) = 1.1, false) AS ok
FROM products
UNION ALL
SELECT 'size_adj', MIN(size_adj), MAX(size_adj), 0.9::DOUBLE, 1.0::DOUBLE,
       COALESCE(MIN(size_adj) = 0.9 AND MAX(size_adj) = 1.0, false)
FROM products
