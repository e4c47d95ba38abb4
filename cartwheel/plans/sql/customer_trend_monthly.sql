-- customer_trend_monthly: reference result in DuckDB SQL over the raw tables.
WITH m AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start,
           count(DISTINCT customer_id) AS total_customers
    FROM raw_orders WHERE status = 'delivered' AND customer_id IS NOT NULL GROUP BY 1),
w AS (SELECT month_start, total_customers,
             lag(total_customers) OVER (ORDER BY month_start) AS prev_total_customers FROM m)
SELECT month_start, total_customers, prev_total_customers,
       total_customers - prev_total_customers AS change,
       CASE WHEN total_customers > prev_total_customers THEN 'Growing'
            WHEN total_customers = prev_total_customers THEN 'Flat'
            WHEN total_customers < prev_total_customers THEN 'Declining' END AS trend,
       coalesce(total_customers < prev_total_customers, FALSE) AS alert
FROM w
