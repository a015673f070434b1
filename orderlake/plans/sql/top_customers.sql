-- The twenty customers with the largest rounded sales; ties by name, null first.
SELECT Customer_Name, round(sum(Sales) * 100) / 100 + 0.0 AS total_sales
FROM warehouse_orders
GROUP BY Customer_Name
ORDER BY total_sales DESC, Customer_Name NULLS FIRST
LIMIT 20
