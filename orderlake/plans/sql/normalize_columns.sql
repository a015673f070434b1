-- The extract unchanged: its column names hold no '.', so renaming leaves them as they are.
SELECT * FROM order_extract
