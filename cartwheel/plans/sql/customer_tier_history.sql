-- customer_tier_history: reference result in DuckDB SQL over the raw tables.
WITH days AS (
    SELECT DISTINCT customer_id, order_date,
           count(*) OVER (PARTITION BY customer_id ORDER BY order_date) AS orders
    FROM raw_orders WHERE status <> 'cancelled' AND customer_id IN (SELECT customer_id FROM raw_customers)),
tiers AS (
    SELECT customer_id, CASE WHEN orders > 5 THEN 'High Value' WHEN orders > 2 THEN 'Medium Value' ELSE 'Low Value' END AS tier,
           min(order_date) AS valid_from, min(orders) AS orders
    FROM days GROUP BY ALL)
SELECT customer_id, tier, valid_from, lead(valid_from) OVER later AS valid_to,
       lead(valid_from) OVER later IS NULL AS is_current, orders
FROM tiers WINDOW later AS (PARTITION BY customer_id ORDER BY valid_from)
