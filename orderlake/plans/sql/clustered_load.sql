-- The reload's fact rows with their order year, as the clustered table holds them.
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
)
SELECT *, CAST(year(Order_Date) AS INTEGER) AS order_year FROM fact
