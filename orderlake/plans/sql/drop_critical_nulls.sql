-- De-duplicated extract rows that have both Sales and Profit.
SELECT * FROM (SELECT DISTINCT * FROM order_extract)
WHERE Sales IS NOT NULL AND NOT isnan(Sales) AND Profit IS NOT NULL AND NOT isnan(Profit)
