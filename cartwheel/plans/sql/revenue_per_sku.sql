-- revenue_per_sku: reference result in DuckDB SQL over the raw tables.
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled'), lf AS (
    SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, o.order_date, o.customer_id,
           o.status AS order_status, p.category, p.subcategory, p.unit_cost,
           l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) AS net,
           l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) - l.quantity * p.unit_cost AS profit
    FROM raw_order_items l
    JOIN sold o ON l.order_id = o.order_id
    JOIN raw_products p ON l.product_id = p.product_id),
r AS (SELECT category, sum(net) AS rev FROM lf GROUP BY category),
a AS (SELECT category, count_if(is_active) AS n FROM raw_products GROUP BY category HAVING count_if(is_active) > 0)
SELECT a.category, coalesce(r.rev, 0) AS revenue, CAST(a.n AS BIGINT) AS active_products,
       CAST(coalesce(r.rev, 0) AS DOUBLE) / a.n AS revenue_per_sku
FROM a LEFT JOIN r ON a.category IS NOT DISTINCT FROM r.category
