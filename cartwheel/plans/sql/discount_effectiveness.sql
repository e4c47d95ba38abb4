-- discount_effectiveness: reference result in DuckDB SQL over the raw tables.
WITH lf AS (
    SELECT p.category, l.discount_pct, l.quantity, l.unit_price * l.quantity AS gross,
           l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) AS net,
           l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) - l.quantity * p.unit_cost AS profit
    FROM raw_order_items l
    JOIN raw_orders o ON l.order_id = o.order_id AND o.status IS NOT NULL AND o.status <> 'cancelled'
    LEFT JOIN raw_products p ON l.product_id = p.product_id),
sums AS (
    SELECT category, discount_pct, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
           CAST(sum(net) AS DECIMAL(38,6)) AS net_revenue, CAST(sum(gross - net) AS DECIMAL(38,6)) AS discount_given,
           CAST(sum(profit) AS DECIMAL(38,6)) AS total_profit
    FROM lf GROUP BY ALL)
SELECT *, CASE WHEN net_revenue <> 0 THEN 100.0 * CAST(total_profit AS DOUBLE) / CAST(net_revenue AS DOUBLE) END AS profit_margin,
       coalesce(profit_margin < 15, FALSE) AS investigate
FROM sums
