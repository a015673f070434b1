-- Sales per order year and the change against the previous year present (null year first).
WITH yearly AS (
    SELECT CAST(year(Order_Date) AS INTEGER) AS year, sum(Sales) AS s
    FROM warehouse_orders
    GROUP BY 1
), lagged AS (
    SELECT year, s, lag(s) OVER (ORDER BY year NULLS FIRST) AS prev FROM yearly
)
SELECT year,
       round(s * 100) / 100 + 0.0 AS total_sales,
       round((s - prev) * 100) / 100 + 0.0 AS yoy_diff,
       round(CASE WHEN prev <> 0 THEN (s - prev) / prev * 100 END * 100) / 100 + 0.0 AS yoy_growth_pct
FROM lagged
ORDER BY year NULLS FIRST
