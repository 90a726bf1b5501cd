-- Each distinct order row once (NULL equal to NULL).
SELECT DISTINCT * FROM delivery_orders
