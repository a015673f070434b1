-- Category and region segments with unrounded sales strictly above 100000, largest first.
SELECT Category, Region,
       round(sum(Sales) * 100) / 100 + 0.0 AS total_sales,
       round(sum(Profit) * 100) / 100 + 0.0 AS total_profit,
       round(CASE WHEN sum(Sales) <> 0 THEN sum(Profit) / sum(Sales) * 100 END * 100) / 100 + 0.0 AS margin_pct
FROM warehouse_orders
GROUP BY Category, Region
HAVING sum(Sales) > 100000
ORDER BY total_sales DESC, Category NULLS FIRST, Region NULLS FIRST
