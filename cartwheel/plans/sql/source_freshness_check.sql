-- source_freshness_check: reference result in DuckDB SQL over the raw tables.
SELECT 'raw_customers' AS source_name, max(_loaded_at) AS max_loaded_at,
       epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) / 3600000000.0 AS age_hours,
       CASE WHEN max(_loaded_at) IS NULL OR epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) > 24 * 3600000000 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) > 12 * 3600000000 THEN 'warn' ELSE 'pass' END AS status
FROM raw_customers
UNION ALL SELECT 'raw_products' AS source_name, max(_loaded_at) AS max_loaded_at,
       epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) / 3600000000.0 AS age_hours,
       CASE WHEN max(_loaded_at) IS NULL OR epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) > 24 * 3600000000 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) > 12 * 3600000000 THEN 'warn' ELSE 'pass' END AS status
FROM raw_products
UNION ALL SELECT 'raw_stores' AS source_name, max(_loaded_at) AS max_loaded_at,
       epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) / 3600000000.0 AS age_hours,
       CASE WHEN max(_loaded_at) IS NULL OR epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) > 24 * 3600000000 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) > 12 * 3600000000 THEN 'warn' ELSE 'pass' END AS status
FROM raw_stores
UNION ALL SELECT 'raw_categories' AS source_name, max(_loaded_at) AS max_loaded_at,
       epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) / 3600000000.0 AS age_hours,
       CASE WHEN max(_loaded_at) IS NULL OR epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) > 24 * 3600000000 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) > 12 * 3600000000 THEN 'warn' ELSE 'pass' END AS status
FROM raw_categories
UNION ALL SELECT 'raw_subcategories' AS source_name, max(_loaded_at) AS max_loaded_at,
       epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) / 3600000000.0 AS age_hours,
       CASE WHEN max(_loaded_at) IS NULL OR epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) > 24 * 3600000000 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) > 12 * 3600000000 THEN 'warn' ELSE 'pass' END AS status
FROM raw_subcategories
UNION ALL SELECT 'raw_orders' AS source_name, max(_loaded_at) AS max_loaded_at,
       epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) / 3600000000.0 AS age_hours,
       CASE WHEN max(_loaded_at) IS NULL OR epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) > 24 * 3600000000 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) > 12 * 3600000000 THEN 'warn' ELSE 'pass' END AS status
FROM raw_orders
UNION ALL SELECT 'raw_order_items' AS source_name, max(_loaded_at) AS max_loaded_at,
       epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) / 3600000000.0 AS age_hours,
       CASE WHEN max(_loaded_at) IS NULL OR epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) > 24 * 3600000000 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) > 12 * 3600000000 THEN 'warn' ELSE 'pass' END AS status
FROM raw_order_items
UNION ALL SELECT 'customer_updates' AS source_name, max(_loaded_at) AS max_loaded_at,
       epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) / 3600000000.0 AS age_hours,
       CASE WHEN max(_loaded_at) IS NULL OR epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) > 24 * 3600000000 THEN 'error'
            WHEN epoch_us(TIMESTAMP '2026-01-01 00:00:00' - max(_loaded_at)) > 12 * 3600000000 THEN 'warn' ELSE 'pass' END AS status
FROM customer_updates
