-- Rows written for each of the nine chart datasets.
WITH T AS (SELECT * FROM warehouse_orders)
SELECT dataset, CAST(row_count AS BIGINT) AS row_count FROM (
    SELECT 0 AS i, 'kpi_cards' AS dataset, 3 AS row_count
    UNION ALL SELECT 1, 'monthly_trend', (SELECT count(DISTINCT strftime(Order_Date, '%Y-%m')) + max(CASE WHEN Order_Date IS NULL THEN 1 ELSE 0 END) FROM T)
    UNION ALL SELECT 2, 'yoy_series', (SELECT count(DISTINCT year(Order_Date)) + max(CASE WHEN Order_Date IS NULL THEN 1 ELSE 0 END) FROM T)
    UNION ALL SELECT 3, 'top_customers_cumulative', (SELECT least(count(*), 20) FROM (SELECT 1 FROM T GROUP BY Customer_Name))
    UNION ALL SELECT 4, 'profit_matrix', (SELECT count(*) FROM (SELECT 1 FROM T GROUP BY Category))
    UNION ALL SELECT 5, 'region_series', (SELECT count(*) FROM (SELECT 1 FROM T GROUP BY Region))
    UNION ALL SELECT 6, 'subcategory_margins', (SELECT count(*) FROM (SELECT 1 FROM T GROUP BY Sub_Category))
    UNION ALL SELECT 7, 'discount_series', (SELECT count(*) FROM (SELECT 1 FROM T GROUP BY Discount))
    UNION ALL SELECT 8, 'loss_making_segments', (SELECT count(*) FROM (SELECT 1 FROM T GROUP BY Category, Region HAVING sum(Profit) < 0))
) ORDER BY i
