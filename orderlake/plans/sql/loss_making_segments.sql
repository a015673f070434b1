-- Category and region segments whose unrounded profit is below zero, worst loss first.
SELECT Category, Region,
       round(sum(Sales) * 100) / 100 + 0.0 AS total_sales,
       round(sum(Profit) * 100) / 100 + 0.0 AS total_profit
FROM warehouse_orders
GROUP BY Category, Region
HAVING sum(Profit) < 0
ORDER BY total_profit, Category NULLS FIRST, Region NULLS FIRST
