-- revenue_by_fiscal_quarter: reference result in DuckDB SQL over the raw tables.
WITH sold AS (SELECT * FROM raw_orders WHERE status IS NOT NULL AND status <> 'cancelled')
SELECT 'Q' || CAST(quarter(order_date) AS VARCHAR) AS fiscal_quarter, sum(total_amount) AS revenue
FROM sold WHERE order_date >= DATE '2024-01-01' AND order_date < DATE '2025-01-01' GROUP BY 1
