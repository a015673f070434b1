-- Profit and margin of every category and region segment present, null keys included.
SELECT Category, Region,
       round(sum(Profit) * 100) / 100 + 0.0 AS total_profit,
       round(CASE WHEN sum(Sales) <> 0 THEN sum(Profit) / sum(Sales) * 100 END * 100) / 100 + 0.0 AS margin_pct
FROM warehouse_orders
GROUP BY Category, Region
