-- kpi_active_product_count: reference result in DuckDB SQL over the raw tables.
SELECT category, CAST(count_if(is_active) AS BIGINT) AS active_product_count FROM raw_products GROUP BY category
