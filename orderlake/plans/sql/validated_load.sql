-- Distinct extract rows that break a rule of the load, with the rules they break.
WITH judged AS (
    SELECT DISTINCT *,
           list_filter([
               CASE WHEN Sales IS NULL OR isnan(Sales) THEN 'sales_present' END,
               CASE WHEN Profit IS NULL OR isnan(Profit) THEN 'profit_present' END,
               CASE WHEN Sales < 0 THEN 'sales_non_negative' END,
               CASE WHEN NOT isnan(Discount) AND (Discount < 0 OR Discount > 1) THEN 'discount_fraction' END,
               CASE WHEN Order_Date IS NOT NULL AND (try_cast(Order_Date AS TIMESTAMP) IS NULL OR NOT regexp_full_match(
                        Order_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')) THEN 'order_date_readable' END,
               CASE WHEN Ship_Date IS NOT NULL AND (try_cast(Ship_Date AS TIMESTAMP) IS NULL OR NOT regexp_full_match(
                        Ship_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')) THEN 'ship_date_readable' END
           ], lambda r: r IS NOT NULL) AS broken_rules
    FROM order_extract
)
SELECT * FROM judged WHERE len(broken_rules) > 0
