-- customer_base_monthly: reference result in DuckDB SQL over the raw tables.
WITH ch AS (
    SELECT u.customer_id, u.email_change_date AS changed_on, u.old_email AS email,
           u.old_status AS status, u.old_region AS region,
           CAST(NULL AS DECIMAL(12,2)) AS lifetime_value, FALSE AS is_current
    FROM customer_updates u WHERE u.customer_id IN (SELECT customer_id FROM raw_customers)
    UNION ALL
    SELECT customer_id, NULL, email, customer_status, region, lifetime_value, TRUE
    FROM raw_customers),
ordered AS (
    SELECT ch.*, c.signup_date,
           lag(ch.changed_on) OVER (PARTITION BY ch.customer_id ORDER BY ch.changed_on ASC NULLS LAST,
               ch.email ASC NULLS FIRST, ch.status ASC NULLS FIRST, ch.region ASC NULLS FIRST) AS prev
    FROM ch JOIN raw_customers c ON c.customer_id = ch.customer_id),
hist AS (
    SELECT md5(customer_id || '-' || strftime(coalesce(prev, signup_date), '%Y-%m-%d')) AS customer_key,
           customer_id, email, status, region, lifetime_value,
           coalesce(prev, signup_date) AS valid_from,
           CAST(changed_on AS TIMESTAMP) AS valid_to, is_current,
           CASE WHEN is_current THEN 'current' ELSE 'historical' END AS version_type
    FROM ordered
    WHERE is_current OR CAST(changed_on AS TIMESTAMP) > CAST(coalesce(prev, signup_date) AS TIMESTAMP)),
ends AS (SELECT last_day(CAST(m AS DATE)) AS month_end
         FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m))
SELECT month_end, status, region, count(*) AS customers
FROM ends JOIN hist ON valid_from <= month_end AND (valid_to IS NULL OR valid_to > CAST(month_end AS TIMESTAMP))
GROUP BY ALL
