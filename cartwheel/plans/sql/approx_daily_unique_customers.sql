-- approx_daily_unique_customers: reference result in DuckDB SQL over the raw tables.
SELECT order_date, count(DISTINCT customer_id) AS unique_customers
FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled' GROUP BY order_date
