-- Rows minus distinct rows of the raw extract, all columns compared.
SELECT CAST((SELECT count(*) FROM order_extract)
            - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_extract)) AS BIGINT) AS duplicates
