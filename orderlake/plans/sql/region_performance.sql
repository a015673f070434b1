-- Per region: distinct orders, sales, profit and profit per order, largest sales first.
SELECT Region,
       count(DISTINCT Order_ID) AS order_count,
       round(sum(Sales) * 100) / 100 + 0.0 AS total_sales,
       round(sum(Profit) * 100) / 100 + 0.0 AS total_profit,
       round(CASE WHEN count(DISTINCT Order_ID) <> 0
                  THEN sum(Profit) / count(DISTINCT Order_ID) END * 100) / 100 + 0.0 AS avg_profit_per_order
FROM warehouse_orders
GROUP BY Region
ORDER BY total_sales DESC, Region NULLS FIRST
