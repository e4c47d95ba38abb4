-- stream_order_lines_quarantine: reference result in DuckDB SQL over the raw tables.
SELECT DISTINCT order_item_id, order_id, product_id, quantity, unit_price, discount_pct, line_total, _loaded_at
FROM raw_order_items
WHERE quantity > 0 AND line_total IS NOT NULL
  AND product_id IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)
