-- raw_source_ingest: reference result in DuckDB SQL over the raw tables.
SELECT 'raw_customers' AS source_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT) AS null_key_rows,
       CAST(coalesce(sum(CASE WHEN k IS NOT NULL AND n > 1 THEN n END), 0) AS BIGINT) AS repeated_key_rows
FROM (SELECT customer_id AS k, count(*) AS n FROM raw_customers GROUP BY customer_id)
UNION ALL SELECT 'raw_products' AS source_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT) AS null_key_rows,
       CAST(coalesce(sum(CASE WHEN k IS NOT NULL AND n > 1 THEN n END), 0) AS BIGINT) AS repeated_key_rows
FROM (SELECT product_id AS k, count(*) AS n FROM raw_products GROUP BY product_id)
UNION ALL SELECT 'raw_stores' AS source_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT) AS null_key_rows,
       CAST(coalesce(sum(CASE WHEN k IS NOT NULL AND n > 1 THEN n END), 0) AS BIGINT) AS repeated_key_rows
FROM (SELECT store_id AS k, count(*) AS n FROM raw_stores GROUP BY store_id)
UNION ALL SELECT 'raw_categories' AS source_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT) AS null_key_rows,
       CAST(coalesce(sum(CASE WHEN k IS NOT NULL AND n > 1 THEN n END), 0) AS BIGINT) AS repeated_key_rows
FROM (SELECT category_id AS k, count(*) AS n FROM raw_categories GROUP BY category_id)
UNION ALL SELECT 'raw_subcategories' AS source_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT) AS null_key_rows,
       CAST(coalesce(sum(CASE WHEN k IS NOT NULL AND n > 1 THEN n END), 0) AS BIGINT) AS repeated_key_rows
FROM (SELECT subcategory_id AS k, count(*) AS n FROM raw_subcategories GROUP BY subcategory_id)
UNION ALL SELECT 'raw_orders' AS source_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT) AS null_key_rows,
       CAST(coalesce(sum(CASE WHEN k IS NOT NULL AND n > 1 THEN n END), 0) AS BIGINT) AS repeated_key_rows
FROM (SELECT order_id AS k, count(*) AS n FROM raw_orders GROUP BY order_id)
UNION ALL SELECT 'raw_order_items' AS source_name, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(coalesce(sum(CASE WHEN k IS NULL THEN n END), 0) AS BIGINT) AS null_key_rows,
       CAST(coalesce(sum(CASE WHEN k IS NOT NULL AND n > 1 THEN n END), 0) AS BIGINT) AS repeated_key_rows
FROM (SELECT order_item_id AS k, count(*) AS n FROM raw_order_items GROUP BY order_item_id)
UNION ALL SELECT 'customer_updates', count(*), CAST(0 AS BIGINT), CAST(0 AS BIGINT) FROM customer_updates
