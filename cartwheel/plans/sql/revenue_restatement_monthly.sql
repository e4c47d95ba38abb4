-- revenue_restatement_monthly: reference result in DuckDB SQL over the raw tables.
WITH versions AS (SELECT DISTINCT order_id, _loaded_at, order_date, status, total_amount FROM raw_orders),
months AS (SELECT DISTINCT date_trunc('month', order_date)::DATE AS order_month FROM versions),
states AS (
    SELECT order_month, 'close' AS moment, order_id, max_by(v, _loaded_at) AS state, min(_loaded_at) AS first_load
    FROM months JOIN versions v ON _loaded_at < order_month + INTERVAL 1 MONTH GROUP BY order_month, order_id
    UNION ALL
    SELECT order_month, 'now', order_id, max_by(v, _loaded_at), min(_loaded_at)
    FROM months CROSS JOIN versions v GROUP BY order_month, order_id),
counted AS (
    SELECT *, state.total_amount AS amount FROM states
    WHERE date_trunc('month', state.order_date) = order_month AND state.status <> 'cancelled')
SELECT order_month, count_if(moment = 'close') AS orders_at_close,
       coalesce(sum(amount) FILTER (moment = 'close'), 0) AS revenue_at_close,
       count_if(moment = 'now') AS orders_now, coalesce(sum(amount) FILTER (moment = 'now'), 0) AS revenue_now,
       coalesce(sum(amount) FILTER (moment = 'now'), 0) - coalesce(sum(amount) FILTER (moment = 'close'), 0) AS restated,
       count_if(moment = 'now' AND first_load >= order_month + INTERVAL 1 MONTH) AS late_orders
FROM counted GROUP BY order_month
