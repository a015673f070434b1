-- Totals for every subset of year, category, region and segment.
WITH lines AS (
    SELECT *, year(Order_Date)::INTEGER AS order_year FROM warehouse_orders
)
SELECT concat_ws(',', CASE WHEN grouping(order_year) = 0 THEN 'order_year' END, CASE WHEN grouping(Category) = 0 THEN 'Category' END,
                 CASE WHEN grouping(Region) = 0 THEN 'Region' END, CASE WHEN grouping(Segment) = 0 THEN 'Segment' END) AS split_by,
       order_year, Category, Region, Segment,
       count(DISTINCT Order_ID) AS orders, sum(Sales) AS total_sales, sum(Profit) AS total_profit
FROM lines GROUP BY CUBE (order_year, Category, Region, Segment)
