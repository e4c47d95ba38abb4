-- revenue_drop_alert: reference result in DuckDB SQL over the raw tables.
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled'),
d AS (SELECT order_date, sum(total_amount) AS rev FROM sold GROUP BY order_date),
w AS (SELECT order_date, rev, lag(rev) OVER (ORDER BY order_date) AS prev FROM d)
SELECT order_date AS metric_date, prev AS prev_revenue, rev AS daily_revenue,
       100.0 * CAST(rev - prev AS DOUBLE) / CAST(prev AS DOUBLE) AS pct_change
FROM w WHERE prev > 0 AND 100.0 * CAST(rev - prev AS DOUBLE) / CAST(prev AS DOUBLE) < -30
