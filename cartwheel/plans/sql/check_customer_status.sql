-- check_customer_status: reference result in DuckDB SQL over the raw tables.
SELECT customer_id, customer_status AS status FROM raw_customers WHERE customer_status NOT IN ('active', 'inactive', 'churned')
