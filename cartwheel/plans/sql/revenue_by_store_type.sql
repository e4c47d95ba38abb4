-- revenue_by_store_type: reference result in DuckDB SQL over the raw tables.
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled')
SELECT CAST(date_trunc('month', o.order_date) AS DATE) AS month_start, s.store_type,
       sum(o.total_amount) AS revenue, count(*) AS orders
FROM sold o LEFT JOIN raw_stores s ON o.store_id = s.store_id
GROUP BY ALL
