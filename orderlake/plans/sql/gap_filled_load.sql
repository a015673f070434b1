-- The reload's fact rows, with nulls filled where all other lines of the order or product agree.
WITH deduped AS (
    SELECT DISTINCT * FROM order_extract
), gated AS (
    SELECT * FROM deduped
    WHERE Sales IS NOT NULL AND NOT isnan(Sales) AND Profit IS NOT NULL AND NOT isnan(Profit)
), fact AS (
    SELECT * REPLACE (
               CASE WHEN regexp_full_match(Order_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                    THEN try_cast(Order_Date AS TIMESTAMP) END AS Order_Date,
               CASE WHEN regexp_full_match(Ship_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                    THEN try_cast(Ship_Date AS TIMESTAMP) END AS Ship_Date),
           CASE WHEN Sales = 0 THEN 0.0 ELSE Profit / Sales * 100 END AS Profit_Margin
    FROM gated
), by_order AS (
    SELECT Order_ID,
           CASE WHEN count(DISTINCT Order_Date) = 1 THEN min(Order_Date) END AS d,
           CASE WHEN count(DISTINCT Ship_Date) = 1 THEN min(Ship_Date) END AS s,
           CASE WHEN count(DISTINCT Customer_Name) = 1 THEN min(Customer_Name) END AS n,
           CASE WHEN count(DISTINCT Region) = 1 THEN min(Region) END AS r
    FROM fact WHERE Order_ID IS NOT NULL GROUP BY Order_ID
), by_product AS (
    SELECT Product_ID,
           CASE WHEN count(DISTINCT Category) = 1 THEN min(Category) END AS c,
           CASE WHEN count(DISTINCT Sub_Category) = 1 THEN min(Sub_Category) END AS u
    FROM fact WHERE Product_ID IS NOT NULL GROUP BY Product_ID
)
SELECT DISTINCT f.* REPLACE (
    coalesce(Order_Date, d) AS Order_Date, coalesce(Ship_Date, s) AS Ship_Date,
    coalesce(Customer_Name, n) AS Customer_Name, coalesce(Region, r) AS Region,
    coalesce(Category, c) AS Category, coalesce(Sub_Category, u) AS Sub_Category)
FROM fact f LEFT JOIN by_order USING (Order_ID) LEFT JOIN by_product USING (Product_ID)
