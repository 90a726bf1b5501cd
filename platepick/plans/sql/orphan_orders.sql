-- Order rows naming an unlisted vendor or an unknown customer, with the reason.
WITH flagged AS (
    SELECT order_id, customer_id, vendor_id, created_at,
           vendor_id IS NOT NULL AND vendor_id NOT IN (SELECT id FROM merchants WHERE id IS NOT NULL)
               AS bad_v,
           customer_id IS NOT NULL AND customer_id NOT IN (
               SELECT customer_id FROM train_customers WHERE customer_id IS NOT NULL
               UNION SELECT customer_id FROM test_customers WHERE customer_id IS NOT NULL) AS bad_c
    FROM delivery_orders
)
SELECT order_id, customer_id, vendor_id, created_at,
       CASE WHEN bad_v AND bad_c THEN 'both' WHEN bad_v THEN 'unknown_vendor'
            ELSE 'unknown_customer' END AS reason
FROM flagged WHERE bad_v OR bad_c
