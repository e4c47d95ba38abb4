-- order_amount_reconciliation: reference result in DuckDB SQL over the raw tables.
WITH newest AS (
    SELECT * FROM raw_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC) = 1),
sums AS (
    SELECT order_id, sum(line_total) AS lines_total
    FROM (SELECT DISTINCT order_item_id, order_id, line_total FROM raw_order_items) GROUP BY order_id),
compared AS (
    SELECT o.order_id, o.subtotal, o.total_amount, lines_total, subtotal - lines_total AS lines_difference,
           total_amount - (subtotal + tax_amount + shipping_cost - discount_amount) AS parts_difference
    FROM newest o LEFT JOIN sums s ON o.order_id = s.order_id)
SELECT * FROM compared WHERE NOT (coalesce(lines_difference = 0, FALSE) AND coalesce(parts_difference = 0, FALSE))
