-- warehouse_test_run: reference result in DuckDB SQL over the raw tables.
SELECT 'check_revenue_non_negative' AS check_name, 'kpi_sanity' AS tag, TRUE AS is_critical, count(*) AS violations,
       CASE WHEN count(*) > 0 THEN 'fail' ELSE 'pass' END AS status FROM (
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled')
SELECT order_id FROM sold WHERE total_amount < 0
)
UNION ALL
SELECT 'check_profit_validity' AS check_name, 'kpi_sanity' AS tag, TRUE AS is_critical, count(*) AS violations,
       CASE WHEN count(*) > 0 THEN 'fail' ELSE 'pass' END AS status FROM (
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled'), lf AS (
    SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, o.order_date, o.customer_id,
           o.status AS order_status, p.category, p.subcategory, p.unit_cost,
           l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) AS net,
           l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) - l.quantity * p.unit_cost AS profit
    FROM raw_order_items l
    JOIN sold o ON l.order_id = o.order_id
    LEFT JOIN raw_products p ON l.product_id = p.product_id)
SELECT order_item_id FROM lf WHERE profit > net OR profit < 0
)
UNION ALL
SELECT 'check_quantity_positive' AS check_name, 'data_quality' AS tag, TRUE AS is_critical, count(*) AS violations,
       CASE WHEN count(*) > 0 THEN 'fail' ELSE 'pass' END AS status FROM (
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled'), lf AS (
    SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, o.order_date, o.customer_id,
           o.status AS order_status, p.category, p.subcategory, p.unit_cost,
           l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) AS net,
           l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) - l.quantity * p.unit_cost AS profit
    FROM raw_order_items l
    JOIN sold o ON l.order_id = o.order_id
    LEFT JOIN raw_products p ON l.product_id = p.product_id)
SELECT order_item_id, quantity FROM lf WHERE quantity <= 0
)
UNION ALL
SELECT 'check_order_status' AS check_name, 'data_quality' AS tag, FALSE AS is_critical, count(*) AS violations,
       CASE WHEN count(*) > 0 THEN 'fail' ELSE 'pass' END AS status FROM (
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled'), lf AS (
    SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, o.order_date, o.customer_id,
           o.status AS order_status, p.category, p.subcategory, p.unit_cost,
           l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) AS net,
           l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) - l.quantity * p.unit_cost AS profit
    FROM raw_order_items l
    JOIN sold o ON l.order_id = o.order_id
    LEFT JOIN raw_products p ON l.product_id = p.product_id)
SELECT order_id, order_status FROM lf WHERE order_status NOT IN ('delivered', 'returned', 'cancelled')
)
UNION ALL
SELECT 'check_customer_status' AS check_name, 'data_quality' AS tag, FALSE AS is_critical, count(*) AS violations,
       CASE WHEN count(*) > 0 THEN 'fail' ELSE 'pass' END AS status FROM (
SELECT customer_id, customer_status AS status FROM raw_customers WHERE customer_status NOT IN ('active', 'inactive', 'churned')
)
UNION ALL
SELECT 'check_orphan_items' AS check_name, 'referential_integrity' AS tag, TRUE AS is_critical, count(*) AS violations,
       CASE WHEN count(*) > 0 THEN 'fail' ELSE 'pass' END AS status FROM (
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled'), lf AS (
    SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, o.order_date, o.customer_id,
           o.status AS order_status, p.category, p.subcategory, p.unit_cost,
           l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) AS net,
           l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) - l.quantity * p.unit_cost AS profit
    FROM raw_order_items l
    JOIN sold o ON l.order_id = o.order_id
    LEFT JOIN raw_products p ON l.product_id = p.product_id)
SELECT order_item_id FROM lf WHERE NOT EXISTS (SELECT 1 FROM sold s WHERE s.order_id = lf.order_id)
)
UNION ALL
SELECT 'check_orphan_orders' AS check_name, 'referential_integrity' AS tag, FALSE AS is_critical, count(*) AS violations,
       CASE WHEN count(*) > 0 THEN 'fail' ELSE 'pass' END AS status FROM (
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled')
SELECT order_id FROM sold s WHERE NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = s.customer_id)
)
UNION ALL
SELECT 'check_order_after_signup' AS check_name, 'data_quality' AS tag, FALSE AS is_critical, count(*) AS violations,
       CASE WHEN count(*) > 0 THEN 'fail' ELSE 'pass' END AS status FROM (
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled')
SELECT s.order_id, s.order_date, c.signup_date FROM sold s JOIN raw_customers c ON s.customer_id = c.customer_id WHERE s.order_date < c.signup_date
)
UNION ALL
SELECT 'check_scd2_no_overlaps' AS check_name, 'scd2' AS tag, TRUE AS is_critical, count(*) AS violations,
       CASE WHEN count(*) > 0 THEN 'fail' ELSE 'pass' END AS status FROM (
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
)
UNION ALL
SELECT 'check_scd2_one_current' AS check_name, 'scd2' AS tag, TRUE AS is_critical, count(*) AS violations,
       CASE WHEN count(*) > 0 THEN 'fail' ELSE 'pass' END AS status FROM (
WITH d AS (SELECT md5(customer_id || '-' || strftime(signup_date, '%Y-%m-%d')) AS customer_key, customer_id, email,
       customer_status AS status, region, lifetime_value, signup_date AS valid_from,
       CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current, 'current' AS version_type
FROM raw_customers
UNION ALL
SELECT md5(customer_id || '-' || strftime(email_change_date, '%Y-%m-%d')), customer_id, old_email, old_status,
       old_region, CAST(NULL AS DECIMAL(12,2)), email_change_date, CAST(email_change_date AS TIMESTAMP),
       FALSE, 'historical'
FROM customer_updates)
SELECT customer_id, count_if(is_current) AS current_rows FROM d GROUP BY customer_id HAVING count_if(is_current) > 1
)
