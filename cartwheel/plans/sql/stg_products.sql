-- stg_products: reference result in DuckDB SQL over the raw tables.
SELECT product_id, product_name, sku, category, subcategory, department, brand,
       unit_cost, list_price, weight_kg, is_active, launch_date,
       CASE WHEN is_active THEN 'Active' ELSE 'Discontinued' END AS product_status,
       list_price - unit_cost AS margin_amount,
       CASE WHEN list_price = 0 THEN NULL ELSE CAST(
        sign((list_price - unit_cost) * 100) * sign(list_price)
        * ((abs(CAST((list_price - unit_cost) * 100 AS BIGINT)) * 20000 + abs(CAST(list_price * 100 AS BIGINT)))
           // (2 * abs(CAST(list_price * 100 AS BIGINT)))) / 10000.0 AS DECIMAL(24,4)) END AS margin_pct
FROM raw_products
