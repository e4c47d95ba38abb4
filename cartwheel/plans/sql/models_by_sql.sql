-- How stores sell in the holiday season and on weekends.
SELECT s.store_id, s.store_name, CAST(year(o.order_date) AS INTEGER) AS order_year,
       month(o.order_date) IN (11, 12) AS is_holiday_season, dayofweek(o.order_date) IN (0, 6) AS is_weekend,
       count(*) AS orders, sum(o.total_amount) AS revenue
FROM raw_orders o JOIN raw_stores s USING (store_id)
WHERE o.status <> 'cancelled' AND o.order_date BETWEEN DATE '2023-01-01' AND DATE '2025-12-31'
GROUP BY ALL
