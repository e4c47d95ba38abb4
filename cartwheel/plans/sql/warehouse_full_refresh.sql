-- warehouse_full_refresh: reference result in DuckDB SQL over the raw tables.
SELECT 'dim_date' AS model_name, count(*) AS row_count FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY)
UNION ALL
SELECT 'dim_store' AS model_name, count(*) AS row_count FROM (
SELECT store_id, store_name, store_type, address, city, state, country, region, manager,
       opened_date, coalesce(store_type = 'flagship', FALSE) AS is_flagship,
       coalesce(store_type = 'international', FALSE) AS is_international,
       CAST(year(opened_date) AS INTEGER) AS opened_year
FROM raw_stores
)
UNION ALL
SELECT 'dim_product_star' AS model_name, count(*) AS row_count FROM (
SELECT product_id, product_name, sku, category, subcategory, department, brand,
       unit_cost, list_price, weight_kg, is_active, launch_date,
       CASE WHEN is_active THEN 'Active' ELSE 'Discontinued' END AS product_status,
       list_price - unit_cost AS margin_amount, CASE WHEN list_price = 0 THEN NULL ELSE CAST(
        sign((list_price - unit_cost) * 100) * sign(list_price)
        * ((abs(CAST((list_price - unit_cost) * 100 AS BIGINT)) * 20000 + abs(CAST(list_price * 100 AS BIGINT)))
           // (2 * abs(CAST(list_price * 100 AS BIGINT)))) / 10000.0 AS DECIMAL(24,4)) END AS margin_pct,
       category AS product_category, department AS product_department, brand AS product_brand
FROM raw_products
)
UNION ALL
SELECT 'dim_product_snowflake' AS model_name, count(*) AS row_count FROM (
SELECT p.product_id, p.product_name, p.sku, p.category, p.subcategory, p.department, p.brand,
       p.unit_cost, p.list_price, p.weight_kg, p.is_active, p.launch_date,
       CASE WHEN p.is_active THEN 'Active' ELSE 'Discontinued' END AS product_status,
       p.list_price - p.unit_cost AS margin_amount, CASE WHEN p.list_price = 0 THEN NULL ELSE CAST(
        sign((p.list_price - p.unit_cost) * 100) * sign(p.list_price)
        * ((abs(CAST((p.list_price - p.unit_cost) * 100 AS BIGINT)) * 20000 + abs(CAST(p.list_price * 100 AS BIGINT)))
           // (2 * abs(CAST(p.list_price * 100 AS BIGINT)))) / 10000.0 AS DECIMAL(24,4)) END AS margin_pct,
       s.subcategory_id, s.category_id, c.category_name, c.category_description
FROM raw_products p
LEFT JOIN raw_subcategories s ON p.subcategory = s.subcategory_name
LEFT JOIN raw_categories c ON s.category_id = c.category_id
)
UNION ALL
SELECT 'dim_customer_scd1' AS model_name, count(*) AS row_count FROM (
SELECT customer_id, first_name, last_name, email, signup_date, customer_status AS status,
       acquisition_channel, lifetime_value, region, country,
       first_name || ' ' || last_name AS full_name,
       coalesce(customer_status = 'active', FALSE) AS is_active,
       CASE WHEN acquisition_channel IN ('organic', 'referral') THEN 'organic'
            WHEN acquisition_channel IN ('paid_search', 'social', 'email') THEN 'paid'
            ELSE 'other' END AS acquisition_type,
       TIMESTAMP '2026-01-01 00:00:00' AS updated_at
FROM raw_customers
)
UNION ALL
SELECT 'dim_customer_scd2' AS model_name, count(*) AS row_count FROM (
SELECT md5(customer_id || '-' || strftime(signup_date, '%Y-%m-%d')) AS customer_key, customer_id, email,
       customer_status AS status, region, lifetime_value, signup_date AS valid_from,
       CAST(NULL AS TIMESTAMP) AS valid_to, TRUE AS is_current, 'current' AS version_type
FROM raw_customers
UNION ALL
SELECT md5(customer_id || '-' || strftime(email_change_date, '%Y-%m-%d')), customer_id, old_email, old_status,
       old_region, CAST(NULL AS DECIMAL(12,2)), email_change_date, CAST(email_change_date AS TIMESTAMP),
       FALSE, 'historical'
FROM customer_updates
)
UNION ALL
SELECT 'fact_orders' AS model_name, count(*) AS row_count FROM (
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
)
UNION ALL
SELECT 'fact_order_items' AS model_name, count(*) AS row_count FROM (
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled')
SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.discount_pct,
       l.line_total, coalesce(l.discount_pct > 0, FALSE) AS has_discount,
       CAST(l.unit_price * l.discount_pct * 0.01 AS DECIMAL(24,6)) AS discount_amount,
       CAST(l.unit_price * l.quantity AS DECIMAL(24,6)) AS gross_line_total,
       CAST(l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) AS DECIMAL(24,6)) AS net_line_total,
       o.order_date, o.customer_id, o.store_id, o.status AS order_status,
       coalesce(o.status = 'delivered', FALSE) AS is_completed,
       CAST(year(o.order_date) AS INTEGER) AS order_year,
       CAST(month(o.order_date) AS INTEGER) AS order_month,
       CAST(quarter(o.order_date) AS INTEGER) AS order_quarter,
       p.category, p.subcategory, p.department, p.brand,
       p.list_price - p.unit_cost AS product_margin_amount,
       CASE WHEN p.list_price = 0 THEN NULL ELSE CAST(
        sign((p.list_price - p.unit_cost) * 100) * sign(p.list_price)
        * ((abs(CAST((p.list_price - p.unit_cost) * 100 AS BIGINT)) * 20000 + abs(CAST(p.list_price * 100 AS BIGINT)))
           // (2 * abs(CAST(p.list_price * 100 AS BIGINT)))) / 10000.0 AS DECIMAL(24,4)) END AS product_margin_pct,
       md5(strftime(o.order_date, '%Y-%m-%d')) AS date_key,
       CAST(l.quantity * p.unit_cost AS DECIMAL(24,6)) AS cost_total,
       CAST(l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) - l.quantity * p.unit_cost AS DECIMAL(24,6)) AS profit
FROM raw_order_items l
JOIN sold o ON l.order_id = o.order_id
LEFT JOIN raw_products p ON l.product_id = p.product_id
)
UNION ALL
SELECT 'rpt_customer_performance' AS model_name, count(*) AS row_count FROM (
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled'),
agg AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS rev, sum(subtotal) AS sub,
               sum(tax_amount) AS tax, sum(shipping_cost) AS ship, sum(discount_amount) AS disc,
               avg(CAST(total_amount AS DOUBLE)) AS aov, min(order_date) AS first_d, max(order_date) AS last_d,
               count_if(status = 'delivered') AS dlv, count_if(status = 'returned') AS ret,
               count_if(shipping_method = 'express') AS exp, count_if(shipping_method = 'standard') AS std
        FROM sold GROUP BY customer_id)
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.email, c.customer_status,
       c.acquisition_channel,
       CASE WHEN c.acquisition_channel IN ('organic', 'referral') THEN 'organic'
            WHEN c.acquisition_channel IN ('paid_search', 'social', 'email') THEN 'paid'
            ELSE 'other' END AS acquisition_type,
       c.region, c.country, c.signup_date, coalesce(a.n, 0) AS total_orders,
       a.rev AS total_revenue, a.sub AS total_subtotal, a.tax AS total_tax, a.ship AS total_shipping,
       a.disc AS total_discounts, a.aov AS avg_order_value, a.first_d AS first_order_date,
       a.last_d AS last_order_date, CAST(datediff('day', c.signup_date, a.last_d) AS INTEGER) AS customer_tenure_days,
       CASE WHEN coalesce(a.n, 0) > 5 THEN 'High Value' WHEN coalesce(a.n, 0) > 2 THEN 'Medium Value' ELSE 'Low Value' END AS customer_tier,
       CASE WHEN c.acquisition_channel IN ('organic', 'referral') THEN 'Organic' ELSE 'Paid' END AS acquisition_category,
       CAST(coalesce(a.dlv, 0) AS BIGINT) AS delivered_orders, CAST(coalesce(a.ret, 0) AS BIGINT) AS returned_orders,
       CAST(coalesce(a.exp, 0) AS BIGINT) AS express_orders, CAST(coalesce(a.std, 0) AS BIGINT) AS standard_orders
FROM raw_customers c LEFT JOIN agg a ON c.customer_id = a.customer_id
)
UNION ALL
SELECT 'rpt_product_performance' AS model_name, count(*) AS row_count FROM (
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled'),
pl AS (SELECT l.product_id, l.order_id, l.quantity, l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) AS net, o.customer_id
       FROM raw_order_items l LEFT JOIN sold o ON l.order_id = o.order_id),
agg AS (SELECT product_id, count(DISTINCT order_id) AS orders, sum(quantity) AS qty, sum(net) AS rev,
               avg(CAST(net AS DOUBLE)) AS aov, count(DISTINCT customer_id) AS custs
        FROM pl GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, p.subcategory, p.department, p.brand, p.list_price,
       p.unit_cost, p.list_price - p.unit_cost AS margin_amount, CASE WHEN p.list_price = 0 THEN NULL ELSE CAST(
        sign((p.list_price - p.unit_cost) * 100) * sign(p.list_price)
        * ((abs(CAST((p.list_price - p.unit_cost) * 100 AS BIGINT)) * 20000 + abs(CAST(p.list_price * 100 AS BIGINT)))
           // (2 * abs(CAST(p.list_price * 100 AS BIGINT)))) / 10000.0 AS DECIMAL(24,4)) END AS margin_pct,
       p.is_active, coalesce(a.orders, 0) AS total_orders, CAST(a.qty AS BIGINT) AS total_quantity_sold,
       a.rev AS total_revenue, a.qty * p.unit_cost AS total_cost, a.rev - a.qty * p.unit_cost AS total_profit,
       a.aov AS avg_order_value, coalesce(a.custs, 0) AS unique_customers,
       CASE WHEN a.qty > 0 THEN CAST(a.rev AS DOUBLE) / a.qty ELSE 0 END AS avg_unit_price,
       CASE WHEN a.qty * p.unit_cost > 0 THEN CAST(a.rev - a.qty * p.unit_cost AS DOUBLE) / CAST(a.qty * p.unit_cost AS DOUBLE) ELSE 0 END AS profit_margin_pct
FROM raw_products p LEFT JOIN agg a ON p.product_id = a.product_id
)
