-- check_order_status: reference result in DuckDB SQL over the raw tables.
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled'), lf AS (
    SELECT l.order_item_id, l.order_id, l.product_id, l.quantity, o.order_date, o.customer_id,
           o.status AS order_status, p.category, p.subcategory, p.unit_cost,
           l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) AS net,
           l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) - l.quantity * p.unit_cost AS profit
    FROM raw_order_items l
    JOIN sold o ON l.order_id = o.order_id
    LEFT JOIN raw_products p ON l.product_id = p.product_id)
SELECT order_id, order_status FROM lf WHERE order_status NOT IN ('delivered', 'returned', 'cancelled')
