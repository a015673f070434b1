-- Missing (null or NaN) Sales and Profit after de-duplication, only columns with any.
WITH d AS (SELECT DISTINCT * FROM order_extract),
c AS (
    SELECT count(*) FILTER (WHERE Sales IS NULL OR isnan(Sales)) AS s,
           count(*) FILTER (WHERE Profit IS NULL OR isnan(Profit)) AS p
    FROM d
)
SELECT "column", missing FROM (
    SELECT 0 AS i, 'Sales' AS "column", CAST(s AS BIGINT) AS missing FROM c WHERE s > 0
    UNION ALL SELECT 1, 'Profit', CAST(p AS BIGINT) FROM c WHERE p > 0
) ORDER BY i
