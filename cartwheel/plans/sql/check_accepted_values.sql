-- check_accepted_values: reference result in DuckDB SQL over the raw tables.
SELECT 'raw_orders.status' AS column_name, status AS bad_value, count(*) AS rows FROM raw_orders WHERE status IS NOT NULL AND status NOT IN ('delivered', 'returned', 'cancelled') GROUP BY status
UNION ALL SELECT 'raw_customers.customer_status' AS column_name, customer_status AS bad_value, count(*) AS rows FROM raw_customers WHERE customer_status IS NOT NULL AND customer_status NOT IN ('active', 'inactive', 'churned') GROUP BY customer_status
UNION ALL SELECT 'raw_customers.acquisition_channel' AS column_name, acquisition_channel AS bad_value, count(*) AS rows FROM raw_customers WHERE acquisition_channel IS NOT NULL AND acquisition_channel NOT IN ('organic', 'referral', 'paid_search', 'social', 'email') GROUP BY acquisition_channel
UNION ALL SELECT 'raw_orders.shipping_method' AS column_name, shipping_method AS bad_value, count(*) AS rows FROM raw_orders WHERE shipping_method IS NOT NULL AND shipping_method NOT IN ('standard', 'express') GROUP BY shipping_method
UNION ALL SELECT 'raw_stores.store_type' AS column_name, store_type AS bad_value, count(*) AS rows FROM raw_stores WHERE store_type IS NOT NULL AND store_type NOT IN ('flagship', 'standard', 'international') GROUP BY store_type
