-- Grand totals of the fact table; one row, all null when it is empty.
SELECT round(sum(Sales) * 100) / 100 + 0.0 AS total_sales,
       round(sum(Profit) * 100) / 100 + 0.0 AS total_profit,
       round(CASE WHEN sum(Sales) <> 0 THEN sum(Profit) / sum(Sales) * 100 END * 100) / 100 + 0.0 AS margin_pct
FROM warehouse_orders
