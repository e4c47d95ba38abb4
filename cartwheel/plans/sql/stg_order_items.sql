-- stg_order_items: reference result in DuckDB SQL over the raw tables.
SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_pct, line_total,
       coalesce(discount_pct > 0, FALSE) AS has_discount,
       CAST(l.unit_price * l.discount_pct * 0.01 AS DECIMAL(24,6)) AS discount_amount,
       CAST(l.unit_price * l.quantity AS DECIMAL(24,6)) AS gross_line_total,
       CAST(l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) AS DECIMAL(24,6)) AS net_line_total
FROM raw_order_items l
