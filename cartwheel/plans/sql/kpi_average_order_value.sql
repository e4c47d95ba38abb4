-- kpi_average_order_value: reference result in DuckDB SQL over the raw tables.
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled'), f AS (SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month FROM sold)
SELECT order_year, order_month, CAST(sum(total_amount) AS DOUBLE) / count(*) AS average_order_value FROM f GROUP BY order_year, order_month
