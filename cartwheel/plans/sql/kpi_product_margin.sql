-- kpi_product_margin: reference result in DuckDB SQL over the raw tables.
SELECT category, avg(CASE WHEN is_active THEN CAST(CASE WHEN list_price = 0 THEN NULL ELSE CAST(
        sign((list_price - unit_cost) * 100) * sign(list_price)
        * ((abs(CAST((list_price - unit_cost) * 100 AS BIGINT)) * 20000 + abs(CAST(list_price * 100 AS BIGINT)))
           // (2 * abs(CAST(list_price * 100 AS BIGINT)))) / 10000.0 AS DECIMAL(24,4)) END AS DOUBLE) END) AS product_margin FROM raw_products GROUP BY category
