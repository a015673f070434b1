-- The ad-hoc query the warehouse_query job runs: order lines, sales and profit per market and segment.
SELECT Market, Segment, count(*) AS order_lines,
       round(sum(Sales), 2) AS total_sales, round(sum(Profit), 2) AS total_profit
FROM warehouse_orders
GROUP BY Market, Segment
ORDER BY total_sales DESC, Market NULLS FIRST, Segment NULLS FIRST
