-- approx_top_products: reference result in DuckDB SQL over the raw tables.
SELECT product_id, count(*) AS lines FROM raw_order_items WHERE product_id IS NOT NULL
GROUP BY product_id ORDER BY lines DESC, product_id LIMIT 20
