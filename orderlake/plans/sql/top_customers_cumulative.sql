-- Top twenty customers with the running share of the top twenty's rounded sales.
WITH top AS (
    SELECT Customer_Name, round(sum(Sales) * 100) / 100 + 0.0 AS total_sales
    FROM warehouse_orders
    GROUP BY Customer_Name
    ORDER BY total_sales DESC, Customer_Name NULLS FIRST
    LIMIT 20
)
SELECT Customer_Name, total_sales,
       sum(total_sales) OVER (ORDER BY total_sales DESC, Customer_Name NULLS FIRST
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       / sum(total_sales) OVER () * 100 AS cumulative_pct
FROM top
ORDER BY total_sales DESC, Customer_Name NULLS FIRST
