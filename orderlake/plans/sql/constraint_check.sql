-- Violations per rule of the loaded fact table.
WITH t AS (
    SELECT count(*) FILTER (WHERE Sales IS NULL OR isnan(Sales)) AS sales_present,
           count(*) FILTER (WHERE Profit IS NULL OR isnan(Profit)) AS profit_present,
           count(*) FILTER (WHERE Sales < 0) AS sales_non_negative,
           count(*) FILTER (WHERE Discount IS NOT NULL AND (Discount < 0 OR Discount > 1)) AS discount_fraction,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM warehouse_orders)) AS rows_distinct,
           count(*) FILTER (WHERE abs(Profit_Margin - CASE WHEN Sales = 0 THEN 0 ELSE Profit / Sales * 100 END) > 0.01)
               AS margin_matches
    FROM warehouse_orders
), r AS (
    SELECT 0 AS i, 'sales_present' AS rule, sales_present AS violations FROM t
    UNION ALL SELECT 1, 'profit_present', profit_present FROM t
    UNION ALL SELECT 2, 'sales_non_negative', sales_non_negative FROM t
    UNION ALL SELECT 3, 'discount_fraction', discount_fraction FROM t
    UNION ALL SELECT 4, 'rows_distinct', rows_distinct FROM t
    UNION ALL SELECT 5, 'margin_matches', margin_matches FROM t
)
SELECT rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM r ORDER BY i
