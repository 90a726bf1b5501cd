-- One row of headline figures across the tables.
SELECT (SELECT count(*) FROM train_customers) AS train_customers,
       (SELECT count(*) FROM test_customers) AS test_customers,
       (SELECT CASE WHEN count(DISTINCT customer_id) = 0 THEN NULL
                    ELSE count(*)::DOUBLE / count(DISTINCT customer_id) END FROM delivery_orders)
           AS avg_orders_per_customer,
       (SELECT CASE WHEN count(DISTINCT customer_id) = 0 THEN NULL
                    ELSE count(*)::DOUBLE / count(DISTINCT customer_id) END FROM train_locations)
           AS avg_locations_per_customer,
       (SELECT count(DISTINCT vendor_id) FROM delivery_orders) AS vendors_ordered_from,
       (SELECT count(*) FROM merchants) AS vendors_listed
