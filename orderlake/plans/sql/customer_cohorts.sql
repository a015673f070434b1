-- Customers by the month of their first order, and how many ordered in each month since.
WITH active AS (
    SELECT DISTINCT Customer_ID, year(Order_Date) * 12 + month(Order_Date) - 1 AS m
    FROM warehouse_orders WHERE Customer_ID IS NOT NULL AND Order_Date IS NOT NULL
), firsts AS (
    SELECT Customer_ID, min(m) AS first FROM active GROUP BY Customer_ID
), sizes AS (
    SELECT first, count(*) AS cohort_size FROM firsts GROUP BY first
), counts AS (
    SELECT first, m, count(*) AS n FROM active JOIN firsts USING (Customer_ID) GROUP BY ALL
), spine AS (
    SELECT first, cohort_size, unnest(range(first, (SELECT max(m) FROM active) + 1)) AS m FROM sizes
)
SELECT printf('%04d-%02d', s.first // 12, s.first % 12 + 1) AS cohort, (s.m - s.first)::INTEGER AS months_since,
       cohort_size, coalesce(n, 0) AS customers, coalesce(n, 0) / cohort_size AS retention
FROM spine s LEFT JOIN counts c ON c.first = s.first AND c.m = s.m
