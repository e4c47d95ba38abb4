-- metric_total_revenue: reference result in DuckDB SQL over the raw tables.
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled')
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, store_id, sum(total_amount) AS revenue FROM sold GROUP BY ALL
