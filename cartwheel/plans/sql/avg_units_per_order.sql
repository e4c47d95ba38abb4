-- avg_units_per_order: reference result in DuckDB SQL over the raw tables.
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled')
SELECT CAST(sum(l.quantity) AS DOUBLE) / nullif(count(DISTINCT l.order_id), 0) AS units_per_order
FROM raw_order_items l JOIN sold o ON l.order_id = o.order_id
