-- Each distinct row of the raw extract once.
SELECT DISTINCT * FROM order_extract
