-- calendar_for_orders: reference result in DuckDB SQL over the raw tables.
WITH days AS (
    SELECT CAST(d AS DATE) AS d FROM generate_series(
        (SELECT CAST(min(order_date) AS TIMESTAMP) FROM raw_orders),
        (SELECT CAST(max(order_date) AS TIMESTAMP) FROM raw_orders), INTERVAL 1 DAY) t(d))
SELECT md5(strftime(d, '%Y-%m-%d')) AS date_key, d AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
       strftime(d, '%B') AS month_name, upper(strftime(d, '%a')) AS day_name,
       dayofweek(d) IN (0, 6) AS is_weekend, month(d) IN (11, 12) AS is_holiday_season,
       CAST(date_trunc('year', d) AS DATE) AS fiscal_year_start,
       CAST(date_trunc('month', d) AS DATE) AS fiscal_month_start,
       'Q' || CAST(quarter(d) AS VARCHAR) AS fiscal_quarter,
       CASE WHEN month(d) <= 6 THEN 'H1' ELSE 'H2' END AS fiscal_half
FROM days
