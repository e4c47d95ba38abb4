-- warehouse_build_selected: reference result in DuckDB SQL over the raw tables.
WITH sold AS (
    SELECT order_id, CAST(year(order_date) AS INTEGER) AS order_year FROM raw_orders
    WHERE status IS NOT NULL AND status <> 'cancelled')
SELECT 'fact_orders' AS model_name, order_year, count(*) AS row_count FROM sold GROUP BY ALL
UNION ALL
SELECT 'fact_order_items', order_year, count(*) FROM raw_order_items l JOIN sold s ON l.order_id = s.order_id
LEFT JOIN raw_products p ON l.product_id = p.product_id GROUP BY ALL
