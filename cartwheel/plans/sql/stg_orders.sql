-- stg_orders: reference result in DuckDB SQL over the raw tables.
SELECT order_id, order_date, customer_id, status, subtotal, tax_amount, shipping_cost,
       discount_amount, total_amount, payment_method, shipping_method, store_id, notes,
       coalesce(status = 'delivered', FALSE) AS is_completed,
       coalesce(status IN ('returned', 'cancelled'), FALSE) AS is_returned_or_cancelled,
       coalesce(shipping_method = 'express', FALSE) AS is_express_shipping,
       coalesce(discount_amount > 0, FALSE) AS has_discount,
       CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month,
       CAST(quarter(order_date) AS INTEGER) AS order_quarter
FROM raw_orders
