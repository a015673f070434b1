-- Descriptive statistics of the raw extract's measures, every row as read, null and NaN skipped.
WITH v AS (
    SELECT 'Sales' AS name, CAST(Sales AS DOUBLE) AS value FROM order_extract
    UNION ALL SELECT 'Profit', CAST(Profit AS DOUBLE) FROM order_extract
    UNION ALL SELECT 'Quantity', CAST(Quantity AS DOUBLE) FROM order_extract
    UNION ALL SELECT 'Discount', CAST(Discount AS DOUBLE) FROM order_extract
), names AS (
    SELECT * FROM (VALUES ('Sales', 0), ('Profit', 1), ('Quantity', 2), ('Discount', 3)) t(name, i)
)
SELECT n.name AS "column",
       count(v.value) AS "count",
       avg(v.value) AS mean,
       CASE WHEN count(v.value) >= 2 THEN stddev_samp(v.value) END AS std,
       min(v.value) AS "min",
       quantile_cont(v.value, 0.25) AS q25,
       quantile_cont(v.value, 0.5) AS median,
       quantile_cont(v.value, 0.75) AS q75,
       max(v.value) AS "max"
FROM names n
LEFT JOIN v ON v.name = n.name AND v.value IS NOT NULL AND NOT isnan(v.value)
GROUP BY n.name, n.i
ORDER BY n.i
