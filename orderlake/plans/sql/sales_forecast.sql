-- Twelve monthly levels and one slope per category, fitted by least squares.
WITH monthly AS (
    SELECT Category, year(Order_Date) * 12 + month(Order_Date) - 1 AS t, sum(Sales) AS y
    FROM warehouse_orders WHERE Order_Date IS NOT NULL GROUP BY ALL
), centred AS (
    SELECT Category, t % 12 AS season, t, y,
           t - avg(t) OVER s AS dt, y - avg(y) OVER s AS dy
    FROM monthly WINDOW s AS (PARTITION BY Category, t % 12)
), slopes AS (
    SELECT Category, CASE WHEN sum(dt * dt) > 0 THEN sum(dt * dy) / sum(dt * dt) END AS slope
    FROM centred GROUP BY Category
), levels AS (
    SELECT Category, season, avg(t) AS t, avg(y) AS y FROM centred GROUP BY Category, season
), ahead AS (
    SELECT (SELECT max(t) FROM monthly) + k AS t FROM range(1, 13) AS r(k)
)
SELECT s.Category, printf('%04d-%02d', a.t // 12, a.t % 12 + 1) AS month, l.y + s.slope * (a.t - l.t) AS forecast
FROM slopes s CROSS JOIN ahead a
LEFT JOIN levels l ON l.Category IS NOT DISTINCT FROM s.Category AND l.season = a.t % 12
