-- Date texts of gated rows that do not parse, counted per column and text.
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
), texts AS (
    SELECT 'Order_Date' AS "column", g.Order_Date AS raw_text FROM gated g
    UNION ALL SELECT 'Ship_Date', g.Ship_Date FROM gated g
)
SELECT "column", raw_text, count(*) AS "rows"
FROM texts
WHERE NOT coalesce(regexp_full_match(raw_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                   AND try_cast(raw_text AS TIMESTAMP) IS NOT NULL, false)
GROUP BY 1, 2
