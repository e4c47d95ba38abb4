-- fact_order_items: reference result in DuckDB SQL over the raw tables.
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
