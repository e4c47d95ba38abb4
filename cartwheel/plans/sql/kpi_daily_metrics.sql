-- kpi_daily_metrics: reference result in DuckDB SQL over the raw tables.
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled'),
lp AS (SELECT l.order_id, sum(l.unit_price * l.quantity * (1 - l.discount_pct * 0.01) - l.quantity * p.unit_cost) AS profit
       FROM raw_order_items l LEFT JOIN raw_products p ON l.product_id = p.product_id
       GROUP BY l.order_id),
op AS (SELECT o.*, lp.profit FROM sold o LEFT JOIN lp ON o.order_id = lp.order_id)
SELECT md5(strftime(order_date, '%Y-%m-%d')) AS metric_key, order_date AS metric_date,
       CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
       CAST(day(order_date) AS INTEGER) AS day, CAST(weekofyear(order_date) AS INTEGER) AS week,
       CAST(dayofweek(order_date) + 1 AS INTEGER) AS day_of_week,
       sum(total_amount) AS daily_revenue, count(*) AS daily_order_count,
       CASE WHEN count(*) > 0 THEN CAST(sum(total_amount) AS DOUBLE) / count(*) ELSE 0 END AS daily_aov,
       sum(profit) AS daily_profit,
       CASE WHEN sum(total_amount) > 0 THEN 100.0 * CAST(sum(profit) AS DOUBLE) / CAST(sum(total_amount) AS DOUBLE) ELSE 0 END AS daily_profit_margin_pct,
       count(DISTINCT customer_id) AS daily_unique_customers,
       CAST(count_if(status = 'delivered') AS BIGINT) AS delivered_orders,
       CAST(count_if(status = 'returned') AS BIGINT) AS returned_orders,
       CASE WHEN count(*) > 0 THEN 100.0 * count_if(status = 'returned') / count(*) ELSE 0 END AS daily_return_rate_pct
FROM op GROUP BY order_date
