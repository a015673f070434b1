-- Status of the nine reports run over the fact table a full reload just wrote.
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
), T AS (SELECT * FROM fact), pareto AS (
    SELECT * FROM (
        SELECT round(sum(s) OVER (ORDER BY s DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                     / sum(s) OVER () * 100 * 100) / 100 AS cumulative_pct
        FROM (SELECT Customer_Name, sum(Sales) AS s FROM T GROUP BY Customer_Name)
    ) WHERE cumulative_pct <= 85
)
SELECT report, CAST(seq AS INTEGER) AS seq, status, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 'executive_summary' AS report, 1 AS seq, 'ok' AS status, 1 AS row_count
    UNION ALL SELECT 'monthly_trend', 2, 'ok', (SELECT count(DISTINCT strftime(Order_Date, '%Y-%m')) + max(CASE WHEN Order_Date IS NULL THEN 1 ELSE 0 END) FROM T)
    UNION ALL SELECT 'yoy_growth', 3, 'ok', (SELECT count(DISTINCT year(Order_Date)) + max(CASE WHEN Order_Date IS NULL THEN 1 ELSE 0 END) FROM T)
    UNION ALL SELECT 'customer_pareto', 4, 'ok', (SELECT count(*) FROM pareto)
    UNION ALL SELECT 'significant_segments', 5, 'ok', (SELECT count(*) FROM (SELECT 1 FROM T GROUP BY Category, Region HAVING sum(Sales) > 100000))
    UNION ALL SELECT 'region_performance', 6, 'ok', (SELECT count(*) FROM (SELECT 1 FROM T GROUP BY Region))
    UNION ALL SELECT 'negative_margin_subcategories', 7, 'ok', (SELECT count(*) FROM (SELECT 1 FROM T GROUP BY Sub_Category HAVING CASE WHEN sum(Sales) <> 0 THEN sum(Profit) / sum(Sales) END < 0))
    UNION ALL SELECT 'discount_impact', 8, 'ok', (SELECT count(*) FROM (SELECT 1 FROM T GROUP BY Discount))
    UNION ALL SELECT 'loss_making_segments', 9, 'ok', (SELECT count(*) FROM (SELECT 1 FROM T GROUP BY Category, Region HAVING sum(Profit) < 0))
) ORDER BY seq
