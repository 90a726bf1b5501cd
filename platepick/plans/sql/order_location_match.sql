-- Order rows matching a saved location of their customer, per split.
WITH tr AS (SELECT DISTINCT customer_id, location_number FROM train_locations),
te AS (SELECT DISTINCT customer_id, location_number FROM test_locations),
flagged AS (
    SELECT o.customer_id,
           EXISTS (SELECT 1 FROM tr WHERE tr.customer_id = o.customer_id
                   AND tr.location_number = o."LOCATION_NUMBER") AS in_train,
           EXISTS (SELECT 1 FROM te WHERE te.customer_id = o.customer_id
                   AND te.location_number = o."LOCATION_NUMBER") AS in_test
    FROM delivery_orders o
)
SELECT count(*) AS orders, count(*) FILTER (WHERE in_train) AS train_matched,
       count(*) FILTER (WHERE NOT in_train AND in_test) AS test_only_matched,
       count(*) FILTER (WHERE NOT in_train AND NOT in_test) AS unmatched
FROM flagged
