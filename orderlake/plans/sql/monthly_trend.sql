-- Sales and profit per 'yyyy-MM' month of Order_Date; undated rows form the null month, listed first.
SELECT strftime(Order_Date, '%Y-%m') AS month,
       round(sum(Sales) * 100) / 100 + 0.0 AS total_sales,
       round(sum(Profit) * 100) / 100 + 0.0 AS total_profit
FROM warehouse_orders
GROUP BY 1
ORDER BY 1 NULLS FIRST
