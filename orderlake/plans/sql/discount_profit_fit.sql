-- Least-squares line of profit against discount, and their correlation.
SELECT CAST(regr_count(Profit, Discount) AS BIGINT) AS n,
       CASE WHEN regr_count(Profit, Discount) >= 2 AND regr_sxx(Profit, Discount) > 0
            THEN regr_slope(Profit, Discount) END AS slope,
       CASE WHEN regr_count(Profit, Discount) >= 2 AND regr_sxx(Profit, Discount) > 0
            THEN regr_intercept(Profit, Discount) END AS intercept,
       CASE WHEN regr_count(Profit, Discount) >= 2 AND regr_sxx(Profit, Discount) > 0
            THEN corr(Discount, Profit) END AS r
FROM warehouse_orders
