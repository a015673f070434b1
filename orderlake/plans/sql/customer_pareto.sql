-- Customers within the top 85 percent of all sales; tied customers share one running total.
WITH customers AS (
    SELECT Customer_Name, sum(Sales) AS s FROM warehouse_orders GROUP BY 1
), shares AS (
    SELECT Customer_Name, s,
           sum(s) OVER () AS t,
           sum(s) OVER (ORDER BY s DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
    FROM customers
), rounded AS (
    SELECT Customer_Name, s,
           round(s * 100) / 100 + 0.0 AS total_sales,
           round(CASE WHEN t <> 0 THEN s / t * 100 END * 100) / 100 + 0.0 AS pct_of_total,
           round(CASE WHEN t <> 0 THEN c / t * 100 END * 100) / 100 + 0.0 AS cumulative_pct
    FROM shares
)
SELECT Customer_Name, total_sales, pct_of_total, cumulative_pct
FROM rounded
WHERE cumulative_pct <= 85
ORDER BY s DESC, Customer_Name NULLS FIRST
