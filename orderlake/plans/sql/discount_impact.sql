-- Per exact discount: line count, sales, profit and average profit per line (null discount first).
SELECT Discount,
       count(*) AS order_count,
       round(sum(Sales) * 100) / 100 + 0.0 AS total_sales,
       round(sum(Profit) * 100) / 100 + 0.0 AS total_profit,
       round(sum(Profit) / count(*) * 100) / 100 + 0.0 AS avg_profit
FROM warehouse_orders
GROUP BY Discount
ORDER BY Discount NULLS FIRST
