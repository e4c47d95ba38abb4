-- All order and sales KPIs per year, quarter, month and day.
WITH sold AS (
    SELECT level, CAST(date_trunc(level, order_date) AS DATE) AS period_start, o.*
    FROM raw_orders o, (SELECT unnest(['year', 'quarter', 'month', 'day']) AS level) WHERE status <> 'cancelled'),
repeats AS (
    SELECT level, period_start, 100.0 * count(*) FILTER (n >= 2) / count(*) AS rate
    FROM (SELECT level, period_start, customer_id, count(*) AS n FROM sold GROUP BY ALL) GROUP BY ALL),
lines AS (
    SELECT level, period_start, order_id, i.quantity * p.unit_cost AS cost,
           CAST(i.unit_price * i.quantity * (100 - i.discount_pct) AS DECIMAL(38,6)) / 100 AS net
    FROM raw_order_items i JOIN sold USING (order_id) LEFT JOIN raw_products p USING (product_id)),
sales AS (
    SELECT level, period_start, sum(CAST(net - cost AS DECIMAL(38,6))) AS profit, sum(CAST(net AS DECIMAL(38,6))) AS net,
           count(*) / count(DISTINCT order_id) AS per_order
    FROM lines GROUP BY ALL)
SELECT level, period_start, sum(total_amount) AS total_revenue, count(*) FILTER (status = 'delivered') AS total_orders,
       sum(total_amount) / count(*) AS average_order_value,
       count(DISTINCT customer_id) FILTER (status = 'delivered') AS total_customers,
       sum(total_amount) / count(DISTINCT customer_id) AS customer_lifetime_value,
       100.0 * count(DISTINCT customer_id) FILTER (status = 'delivered') / count(DISTINCT customer_id) AS conversion_rate,
       100.0 * count(*) FILTER (status = 'returned') / count(*) AS return_rate, any_value(rate) AS repeat_customer_rate,
       100.0 * count(*) FILTER (shipping_method = 'express') / count(*) AS express_shipping_pct,
       100.0 * count(*) FILTER (discount_amount > 0) / count(*) AS discount_rate,
       any_value(profit) AS total_profit, CAST(100.0 * any_value(profit) / any_value(net) AS DOUBLE) AS profit_margin,
       any_value(per_order) AS avg_products_per_order
FROM sold JOIN repeats USING (level, period_start) LEFT JOIN sales USING (level, period_start)
GROUP BY level, period_start
