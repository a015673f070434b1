-- Sub-categories whose unrounded margin is negative (zero-sales groups left out), worst first.
SELECT Sub_Category,
       round(sum(Sales) * 100) / 100 + 0.0 AS total_sales,
       round(sum(Profit) * 100) / 100 + 0.0 AS total_profit,
       round(CASE WHEN sum(Sales) <> 0 THEN sum(Profit) / sum(Sales) * 100 END * 100) / 100 + 0.0 AS margin_pct
FROM warehouse_orders
GROUP BY Sub_Category
HAVING CASE WHEN sum(Sales) <> 0 THEN sum(Profit) / sum(Sales) END < 0
ORDER BY margin_pct NULLS FIRST, Sub_Category NULLS FIRST
