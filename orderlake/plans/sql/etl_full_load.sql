-- The audit of a full reload: row counts at each stage of the load.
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
), m AS (
    SELECT 0 AS i, 'rows_read' AS metric, (SELECT count(*) FROM order_extract) AS value
    UNION ALL SELECT 1, 'columns_read', (SELECT count(*) FROM information_schema.columns WHERE table_name = 'order_extract')
    UNION ALL SELECT 2, 'rows_after_dedup', (SELECT count(*) FROM deduped)
    UNION ALL SELECT 3, 'rows_after_null_drop', (SELECT count(*) FROM gated)
    UNION ALL SELECT 4, 'fact_rows', (SELECT count(*) FROM fact)
    UNION ALL SELECT 5, 'summary_rows',
        (SELECT count(*) FROM (SELECT DISTINCT Category, Region FROM fact
                               WHERE Category IS NOT NULL AND Region IS NOT NULL))
)
SELECT metric, CAST(value AS BIGINT) AS value FROM m ORDER BY i
