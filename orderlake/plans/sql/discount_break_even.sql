-- The smallest discount from which every present higher discount loses money on average per line.
WITH lv AS (
    SELECT Discount, count(*) AS lines, sum(Profit) AS profit, avg(Profit) AS a
    FROM warehouse_orders
    WHERE Discount IS NOT NULL
    GROUP BY Discount
), be AS (
    SELECT min(d.Discount) AS break_even
    FROM lv d
    WHERE NOT EXISTS (SELECT 1 FROM lv e WHERE e.Discount >= d.Discount AND NOT (e.a < 0))
)
SELECT CAST(be.break_even AS DOUBLE) AS break_even,
       CAST(CASE WHEN be.break_even IS NOT NULL
                 THEN coalesce((SELECT sum(lines) FROM lv WHERE lv.Discount >= be.break_even), 0) END AS BIGINT)
           AS lines_at_or_above,
       CAST((SELECT sum(profit) FROM lv WHERE lv.Discount >= be.break_even) AS DOUBLE) AS profit_at_or_above
FROM be
