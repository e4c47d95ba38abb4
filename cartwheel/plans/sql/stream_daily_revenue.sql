-- stream_daily_revenue: reference result in DuckDB SQL over the raw tables.
WITH latest AS (
    SELECT * FROM raw_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC) = 1)
SELECT order_date, sum(total_amount) AS revenue, count(*) AS orders
FROM latest WHERE status IS NOT NULL AND status <> 'cancelled' GROUP BY order_date
