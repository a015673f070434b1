-- Profit by segment as it was, and with every discount above 40 percent capped there.
WITH lines AS (
    SELECT *, coalesce(Discount > 0.4 AND Discount < 1, false) AS capped FROM warehouse_orders
)
SELECT Category, Region, count(*) FILTER (capped) AS lines_capped, sum(Profit) AS actual_profit,
       sum(Profit + CASE WHEN capped THEN Sales / (1 - Discount) * 0.6 - Sales ELSE 0 END) AS capped_profit
FROM lines GROUP BY Category, Region
