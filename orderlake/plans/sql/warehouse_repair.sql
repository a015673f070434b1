-- Each line once, whatever margins its copies carry, with the margin computed anew.
SELECT DISTINCT * REPLACE (CASE WHEN Sales = 0 THEN 0.0 ELSE Profit / Sales * 100 END AS Profit_Margin)
FROM warehouse_orders
