-- stream_orders_latest_state: reference result in DuckDB SQL over the raw tables.
SELECT order_id, order_date, customer_id, status, total_amount, store_id, _loaded_at
FROM raw_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC) = 1
