-- new_customers_daily: reference result in DuckDB SQL over the raw tables.
WITH f AS (SELECT customer_id, min(order_date) AS d FROM raw_orders WHERE status = 'delivered' GROUP BY customer_id)
SELECT d AS first_order_date, count(*) AS new_customers FROM f GROUP BY d
