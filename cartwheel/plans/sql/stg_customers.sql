-- stg_customers: reference result in DuckDB SQL over the raw tables.
SELECT customer_id, first_name, last_name, email, signup_date, customer_status,
       acquisition_channel, lifetime_value, region, country,
       first_name || ' ' || last_name AS full_name,
       coalesce(customer_status = 'active', FALSE) AS is_active,
       CASE WHEN acquisition_channel IN ('organic', 'referral') THEN 'organic'
            WHEN acquisition_channel IN ('paid_search', 'social', 'email') THEN 'paid'
            ELSE 'other' END AS acquisition_type
FROM raw_customers
