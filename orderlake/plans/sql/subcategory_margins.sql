-- Margin of every sub-category with a flag for a negative rounded margin.
WITH m AS (
    SELECT Sub_Category,
           round(CASE WHEN sum(Sales) <> 0 THEN sum(Profit) / sum(Sales) * 100 END * 100) / 100 + 0.0 AS margin_pct
    FROM warehouse_orders
    GROUP BY Sub_Category
)
SELECT Sub_Category, margin_pct, coalesce(margin_pct < 0, false) AS is_negative
FROM m
ORDER BY margin_pct NULLS FIRST, Sub_Category NULLS FIRST
