-- How an incremental load would treat each fact row of the extract.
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
), c AS (
    SELECT max(Order_Date) AS cutoff FROM warehouse_orders
), o AS (
    SELECT CASE WHEN c.cutoff IS NULL THEN 'appended'
                WHEN f.Order_Date IS NULL THEN 'no_date'
                WHEN f.Order_Date > c.cutoff THEN 'appended'
                ELSE 'same_day_or_earlier' END AS outcome,
           f.Sales
    FROM fact f, c
), names AS (
    SELECT * FROM (VALUES ('appended', 0), ('same_day_or_earlier', 1), ('no_date', 2)) t(outcome, i)
)
SELECT n.outcome, CAST(count(o.outcome) AS BIGINT) AS "rows", sum(o.Sales) AS sales,
       (SELECT cutoff FROM c) AS cutoff
FROM names n LEFT JOIN o ON o.outcome = n.outcome
GROUP BY n.outcome, n.i
ORDER BY n.i
