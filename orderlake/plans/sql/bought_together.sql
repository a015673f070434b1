-- Sub-categories that orders hold together, against how often chance would have it.
WITH held AS (
    SELECT DISTINCT Order_ID, Sub_Category AS sub FROM warehouse_orders
    WHERE Order_ID IS NOT NULL AND Sub_Category IS NOT NULL
), alone AS (
    SELECT sub, count(*) AS n FROM held GROUP BY sub
), pairs AS (
    SELECT a.sub AS a, b.sub AS b, count(*) AS n
    FROM held a JOIN held b ON a.Order_ID = b.Order_ID AND a.sub < b.sub
    GROUP BY ALL
)
SELECT a AS sub_category_a, b AS sub_category_b, p.n AS orders_with_both,
       x.n AS orders_with_a, y.n AS orders_with_b,
       p.n::DOUBLE * (SELECT count(DISTINCT Order_ID) FROM held) / (x.n::DOUBLE * y.n) AS lift
FROM pairs p JOIN alone x ON x.sub = a JOIN alone y ON y.sub = b
