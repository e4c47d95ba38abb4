-- metric_total_orders: reference result in DuckDB SQL over the raw tables.
SELECT CAST(date_trunc('week', order_date) AS DATE) AS week_start, store_id, count(*) AS orders FROM raw_orders WHERE status = 'delivered' GROUP BY ALL
