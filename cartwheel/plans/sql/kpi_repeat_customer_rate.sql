-- kpi_repeat_customer_rate: reference result in DuckDB SQL over the raw tables.
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled'), f AS (SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month FROM sold), pc AS (SELECT order_year, order_month, customer_id, count(*) AS n FROM f GROUP BY ALL)
SELECT order_year, order_month, 100.0 * count_if(n >= 2) / count(*) AS repeat_customer_rate FROM pc GROUP BY order_year, order_month
