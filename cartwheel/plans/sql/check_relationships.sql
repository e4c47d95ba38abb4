-- check_relationships: reference result in DuckDB SQL over the raw tables.
SELECT order_item_id, 'order' AS relationship, order_id AS missing_key FROM raw_order_items
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM raw_orders WHERE order_id IS NOT NULL)
UNION ALL
SELECT order_item_id, 'product', product_id FROM raw_order_items
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM raw_products WHERE product_id IS NOT NULL)
