-- The three headline figures as display text, in card order.
WITH t AS (
    SELECT round(sum(Sales) * 100) / 100 + 0.0 AS s,
           round(sum(Profit) * 100) / 100 + 0.0 AS p,
           round(CASE WHEN sum(Sales) <> 0 THEN sum(Profit) / sum(Sales) * 100 END * 100) / 100 + 0.0 AS m
    FROM warehouse_orders
)
SELECT label, value FROM (
    SELECT 0 AS i, 'Total Sales' AS label, '$' || format('{:,.0f}', s) AS value FROM t
    UNION ALL SELECT 1, 'Total Profit', '$' || format('{:,.0f}', p) FROM t
    UNION ALL SELECT 2, 'Margin %', CAST(m AS VARCHAR) || '%' FROM t
) ORDER BY i
