-- metric_total_revenue_daily_by_customer: reference result in DuckDB SQL over the raw tables.
SELECT order_date, customer_id, sum(total_amount) AS revenue
FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled' GROUP BY order_date, customer_id
