-- Per market: lines, lines shipped before they were ordered, lines missing a date, share shipped early.
SELECT Market,
       count(*) AS lines,
       count(*) FILTER (WHERE Order_Date IS NOT NULL AND Ship_Date IS NOT NULL AND Ship_Date < Order_Date)
           AS shipped_before_order,
       count(*) FILTER (WHERE Order_Date IS NULL OR Ship_Date IS NULL) AS missing_date,
       round(CASE WHEN count(*) FILTER (WHERE Order_Date IS NOT NULL AND Ship_Date IS NOT NULL) <> 0
                  THEN CAST(count(*) FILTER (WHERE Order_Date IS NOT NULL AND Ship_Date IS NOT NULL
                                                   AND Ship_Date < Order_Date) AS DOUBLE)
                       / count(*) FILTER (WHERE Order_Date IS NOT NULL AND Ship_Date IS NOT NULL) END
             * 100 * 100) / 100 + 0.0 AS early_pct
FROM warehouse_orders
GROUP BY Market
ORDER BY Market NULLS FIRST
