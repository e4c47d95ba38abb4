-- check_unique_keys: reference result in DuckDB SQL over the raw tables.
SELECT 'raw_customers' AS table_name, customer_id AS key_value, count(*) AS occurrences FROM raw_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1 UNION ALL SELECT 'raw_products' AS table_name, product_id AS key_value, count(*) AS occurrences FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1 UNION ALL SELECT 'raw_stores' AS table_name, store_id AS key_value, count(*) AS occurrences FROM raw_stores WHERE store_id IS NOT NULL GROUP BY store_id HAVING count(*) > 1 UNION ALL SELECT 'raw_categories' AS table_name, category_id AS key_value, count(*) AS occurrences FROM raw_categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1 UNION ALL SELECT 'raw_subcategories' AS table_name, subcategory_id AS key_value, count(*) AS occurrences FROM raw_subcategories WHERE subcategory_id IS NOT NULL GROUP BY subcategory_id HAVING count(*) > 1 UNION ALL SELECT 'raw_orders' AS table_name, order_id AS key_value, count(*) AS occurrences FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1 UNION ALL SELECT 'raw_order_items' AS table_name, order_item_id AS key_value, count(*) AS occurrences FROM raw_order_items WHERE order_item_id IS NOT NULL GROUP BY order_item_id HAVING count(*) > 1
