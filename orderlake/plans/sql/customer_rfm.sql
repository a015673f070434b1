-- Customers with scores from 1 to 5 for recency, frequency and sales, by the share of customers below them.
WITH customers AS (
    SELECT Customer_ID, max(Order_Date) AS last_order, count(DISTINCT Order_ID) AS orders,
           round(sum(Sales::DECIMAL(30, 10))::DOUBLE * 100) / 100 + 0.0 AS total_sales
    FROM warehouse_orders WHERE Customer_ID IS NOT NULL GROUP BY Customer_ID
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order NULLS FIRST) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_sales NULLS FIRST) - 1) // count(*) OVER ())::INTEGER AS sales_score
FROM customers
