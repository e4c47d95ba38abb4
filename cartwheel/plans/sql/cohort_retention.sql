-- cohort_retention: reference result in DuckDB SQL over the raw tables.
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled'),
m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS mon FROM sold),
c AS (SELECT customer_id, mon, min(mon) OVER (PARTITION BY customer_id) AS cohort FROM m),
a AS (SELECT cohort AS cohort_month, CAST(datediff('month', cohort, mon) AS INTEGER) AS months_since, count(*) AS active_customers FROM c GROUP BY ALL),
s AS (SELECT cohort_month, active_customers AS cohort_size FROM a WHERE months_since = 0)
SELECT a.cohort_month, a.months_since, a.active_customers, s.cohort_size,
       CAST(a.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN s ON a.cohort_month = s.cohort_month
