-- check_not_null_keys: reference result in DuckDB SQL over the raw tables.
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, CAST(count_if(customer_id IS NULL) AS BIGINT) AS null_rows FROM raw_customers
UNION ALL SELECT 'raw_products' AS table_name, 'product_id' AS column_name, CAST(count_if(product_id IS NULL) AS BIGINT) AS null_rows FROM raw_products
UNION ALL SELECT 'raw_stores' AS table_name, 'store_id' AS column_name, CAST(count_if(store_id IS NULL) AS BIGINT) AS null_rows FROM raw_stores
UNION ALL SELECT 'raw_categories' AS table_name, 'category_id' AS column_name, CAST(count_if(category_id IS NULL) AS BIGINT) AS null_rows FROM raw_categories
UNION ALL SELECT 'raw_subcategories' AS table_name, 'subcategory_id' AS column_name, CAST(count_if(subcategory_id IS NULL) AS BIGINT) AS null_rows FROM raw_subcategories
UNION ALL SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, CAST(count_if(order_id IS NULL) AS BIGINT) AS null_rows FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, CAST(count_if(customer_id IS NULL) AS BIGINT) AS null_rows FROM raw_orders
UNION ALL SELECT 'raw_orders' AS table_name, 'order_date' AS column_name, CAST(count_if(order_date IS NULL) AS BIGINT) AS null_rows FROM raw_orders
UNION ALL SELECT 'raw_order_items' AS table_name, 'order_item_id' AS column_name, CAST(count_if(order_item_id IS NULL) AS BIGINT) AS null_rows FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, CAST(count_if(order_id IS NULL) AS BIGINT) AS null_rows FROM raw_order_items
UNION ALL SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name, CAST(count_if(product_id IS NULL) AS BIGINT) AS null_rows FROM raw_order_items
