-- Whether each required measure column exists in the extract.
SELECT r.name AS "column",
       EXISTS (SELECT 1 FROM information_schema.columns c
               WHERE c.table_name = 'order_extract' AND c.column_name = r.name) AS present
FROM (VALUES ('Sales', 0), ('Profit', 1), ('Quantity', 2), ('Discount', 3)) r(name, i)
ORDER BY r.i
