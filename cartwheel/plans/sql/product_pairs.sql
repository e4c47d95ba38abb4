-- product_pairs: reference result in DuckDB SQL over the raw tables.
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled'),
x AS (SELECT l.order_id, l.product_id FROM raw_order_items l JOIN sold o ON l.order_id = o.order_id WHERE l.product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pairs
FROM x a JOIN x b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL
