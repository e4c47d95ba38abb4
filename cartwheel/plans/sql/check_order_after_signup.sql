-- check_order_after_signup: reference result in DuckDB SQL over the raw tables.
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled')
SELECT s.order_id, s.order_date, c.signup_date FROM sold s JOIN raw_customers c ON s.customer_id = c.customer_id WHERE s.order_date < c.signup_date
