-- Monthly sales of the warehouse against those of a full reload from the extract.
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
), w AS (
    SELECT strftime(Order_Date, '%Y-%m') AS month, sum(Sales) AS warehouse_sales FROM warehouse_orders GROUP BY 1
), r AS (
    SELECT strftime(Order_Date, '%Y-%m') AS month, sum(Sales) AS reload_sales FROM fact GROUP BY 1
)
SELECT coalesce(w.month, r.month) AS month, warehouse_sales, reload_sales,
       coalesce(reload_sales, 0) - coalesce(warehouse_sales, 0) AS diff
FROM w FULL OUTER JOIN r ON w.month IS NOT DISTINCT FROM r.month
ORDER BY month NULLS FIRST
