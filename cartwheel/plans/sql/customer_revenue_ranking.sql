-- customer_revenue_ranking: reference result in DuckDB SQL over the raw tables.
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled'),
r AS (SELECT s.customer_id, sum(s.total_amount) AS customer_revenue FROM sold s GROUP BY s.customer_id)
SELECT CAST(row_number() OVER (ORDER BY r.customer_revenue DESC NULLS LAST, r.customer_id) AS INTEGER) AS rank,
       r.customer_id, c.first_name || ' ' || c.last_name AS full_name, r.customer_revenue
FROM r JOIN raw_customers c ON r.customer_id = c.customer_id
ORDER BY r.customer_revenue DESC NULLS LAST, r.customer_id LIMIT 100
