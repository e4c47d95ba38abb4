-- metric_average_order_value: reference result in DuckDB SQL over the raw tables.
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month_start, customer_id, avg(CAST(total_amount AS DOUBLE)) AS average_order_value FROM raw_orders GROUP BY ALL
