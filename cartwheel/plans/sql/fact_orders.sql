-- fact_orders: reference result in DuckDB SQL over the raw tables.
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled')
SELECT order_id, order_date, customer_id, store_id, status, subtotal, tax_amount, shipping_cost,
       discount_amount, total_amount, payment_method, shipping_method,
       coalesce(status = 'delivered', FALSE) AS is_completed,
       coalesce(status IN ('returned', 'cancelled'), FALSE) AS is_returned_or_cancelled,
       coalesce(discount_amount > 0, FALSE) AS has_discount,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(quarter(order_date) AS INTEGER) AS order_quarter,
       md5(strftime(order_date, '%Y-%m-%d')) AS date_key, customer_id AS customer_key_scd1,
       CASE WHEN status = 'delivered' THEN 1 ELSE 0 END AS is_delivered_flag
FROM sold
