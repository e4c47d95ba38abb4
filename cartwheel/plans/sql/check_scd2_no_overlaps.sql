-- check_scd2_no_overlaps: reference result in DuckDB SQL over the raw tables.
WITH d AS (SELECT md5(customer_id || '-' || strftime(signup_date, '%Y-%m-%d')) AS customer_key, customer_id, email,
       customer_status AS status, region, lifetime_value, signup_date AS valid_from,
       CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current, 'current' AS version_type
FROM raw_customers
UNION ALL
SELECT md5(customer_id || '-' || strftime(email_change_date, '%Y-%m-%d')), customer_id, old_email, old_status,
       old_region, CAST(NULL AS DECIMAL(12,2)), email_change_date, CAST(email_change_date AS TIMESTAMP),
       FALSE, 'historical'
FROM customer_updates)
SELECT a.customer_id, a.valid_from, a.valid_to FROM d a
WHERE EXISTS (SELECT 1 FROM d b WHERE a.customer_id = b.customer_id AND a.customer_key <> b.customer_key
  AND CAST(a.valid_from AS TIMESTAMP) < b.valid_to
  AND (a.valid_to IS NULL OR a.valid_to > CAST(b.valid_from AS TIMESTAMP)))
