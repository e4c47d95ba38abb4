-- sku_rationalization: reference result in DuckDB SQL over the raw tables.
WITH sales AS (
    SELECT product_id, order_date, quantity, unit_price * quantity * (1 - discount_pct * 0.01) AS net
    FROM raw_order_items JOIN raw_orders USING (order_id) WHERE status <> 'cancelled'),
listed AS (
    SELECT p.product_id, any_value(product_name) AS product_name, any_value(category) AS category,
           coalesce(sum(net), 0) AS net_revenue, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
           sum(net - quantity * unit_cost) AS total_profit, max(order_date) AS last_sold
    FROM raw_products p LEFT JOIN sales s ON s.product_id = p.product_id WHERE is_active GROUP BY p.product_id)
SELECT *, row_number() OVER ranked AS revenue_rank,
       CASE WHEN sum(net_revenue) OVER (PARTITION BY category) > 0
            THEN CAST(sum(net_revenue) OVER (ranked ROWS UNBOUNDED PRECEDING) AS DOUBLE)
                 / CAST(sum(net_revenue) OVER (PARTITION BY category) AS DOUBLE) END AS cumulative_share
FROM listed WINDOW ranked AS (PARTITION BY category ORDER BY net_revenue DESC, product_id)
