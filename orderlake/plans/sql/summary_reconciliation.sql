-- Fact totals against the segment summary's totals.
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
), summary AS (
    SELECT Category, Region, sum(Sales) AS s, sum(Profit) AS p
    FROM fact WHERE Category IS NOT NULL AND Region IS NOT NULL
    GROUP BY Category, Region
), t AS (
    SELECT count(*) AS fact_rows, sum(Sales) AS fact_sales, sum(Profit) AS fact_profit,
           count(*) FILTER (WHERE Category IS NULL OR Region IS NULL) AS unsummarized_rows
    FROM fact
)
SELECT CAST(fact_rows AS BIGINT) AS fact_rows, fact_sales, fact_profit,
       (SELECT sum(s) FROM summary) AS summary_sales, (SELECT sum(p) FROM summary) AS summary_profit,
       CAST(unsummarized_rows AS BIGINT) AS unsummarized_rows,
       fact_sales - (SELECT sum(s) FROM summary) AS gap_sales,
       fact_profit - (SELECT sum(p) FROM summary) AS gap_profit
FROM t
