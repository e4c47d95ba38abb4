-- int_product_snowflake: reference result in DuckDB SQL over the raw tables.
SELECT p.product_id, p.product_name, p.sku, p.category, p.subcategory, p.department, p.brand,
       p.unit_cost, p.list_price, p.weight_kg, p.is_active,
       CASE WHEN p.is_active THEN 'Active' ELSE 'Discontinued' END AS product_status,
       p.list_price - p.unit_cost AS margin_amount, CASE WHEN p.list_price = 0 THEN NULL ELSE CAST(
        sign((p.list_price - p.unit_cost) * 100) * sign(p.list_price)
        * ((abs(CAST((p.list_price - p.unit_cost) * 100 AS BIGINT)) * 20000 + abs(CAST(p.list_price * 100 AS BIGINT)))
           // (2 * abs(CAST(p.list_price * 100 AS BIGINT)))) / 10000.0 AS DECIMAL(24,4)) END AS margin_pct,
       s.subcategory_id, s.subcategory_name, c.category_id, c.category_name, c.category_description
FROM raw_products p
LEFT JOIN raw_subcategories s ON p.subcategory = s.subcategory_name
LEFT JOIN raw_categories c ON s.category_id = c.category_id
