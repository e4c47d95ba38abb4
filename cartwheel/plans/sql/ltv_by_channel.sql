-- ltv_by_channel: reference result in DuckDB SQL over the raw tables.
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled'),
r AS (SELECT customer_id, sum(total_amount) AS rev FROM sold GROUP BY customer_id),
pc AS (SELECT c.customer_id, c.acquisition_channel, r.rev FROM raw_customers c LEFT JOIN r ON c.customer_id = r.customer_id),
g AS (SELECT acquisition_channel, count(DISTINCT customer_id) AS n, CAST(sum(rev) * 100 AS BIGINT) AS cents,
             avg(CAST(rev AS DOUBLE)) AS ltv FROM pc GROUP BY acquisition_channel)
SELECT acquisition_channel, n AS customer_count,
       CAST(sign(cents) * ((abs(cents) * 2 + n) // (2 * n)) / 100.0 AS DECIMAL(24,2)) AS avg_ltv, ltv
FROM g
