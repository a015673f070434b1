-- Each discount rate with its line count and average profit per line.
SELECT Discount,
       count(*) AS order_count,
       round(sum(Profit) / count(*) * 100) / 100 + 0.0 AS avg_profit
FROM warehouse_orders
GROUP BY Discount
ORDER BY Discount NULLS FIRST
