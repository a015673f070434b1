-- The extract with Order_Date and Ship_Date parsed strictly; unreadable text becomes null.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(Order_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN try_cast(Order_Date AS TIMESTAMP) END AS Order_Date,
    CASE WHEN regexp_full_match(Ship_Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN try_cast(Ship_Date AS TIMESTAMP) END AS Ship_Date)
FROM order_extract
