-- check_orphan_orders: reference result in DuckDB SQL over the raw tables.
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled')
SELECT order_id FROM sold s WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = s.customer_id)
