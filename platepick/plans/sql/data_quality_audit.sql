-- Rule violations per raw table; every rule is a row, 0 when none.
WITH cust AS (
    SELECT 'train_customers' AS t, * FROM train_customers
    UNION ALL BY NAME SELECT 'test_customers' AS t, * FROM test_customers
), cust_rules AS (
    SELECT t AS table_name,
           count(*) FILTER (WHERE created_at IS NOT NULL AND NOT coalesce(
               regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
               AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))
               AS bad_created_at,
           count(*) FILTER (WHERE dob IS NOT NULL AND NOT (2025.0 - dob BETWEEN 13 AND 100))
               AS impossible_age,
           count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'male', 'Female'))
               AS unmapped_gender
    FROM cust GROUP BY t
), repeats AS (
    SELECT 'train_customers' AS table_name, (SELECT count(*) FROM train_customers)
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM train_customers)) AS n
    UNION ALL SELECT 'test_customers', (SELECT count(*) FROM test_customers)
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM test_customers))
    UNION ALL SELECT 'train_locations', (SELECT count(*) FROM train_locations)
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM train_locations))
    UNION ALL SELECT 'test_locations', (SELECT count(*) FROM test_locations)
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM test_locations))
    UNION ALL SELECT 'delivery_orders', (SELECT count(*) FROM delivery_orders)
           - (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_orders))
)
SELECT table_name, 'bad_created_at' AS rule, bad_created_at AS violating_rows FROM cust_rules
UNION ALL SELECT table_name, 'impossible_age', impossible_age FROM cust_rules
UNION ALL SELECT table_name, 'unmapped_gender', unmapped_gender FROM cust_rules
UNION ALL SELECT table_name, 'repeated_row', n FROM repeats
UNION ALL SELECT 'train_locations', 'null_coordinate',
    (SELECT count(*) FROM train_locations WHERE latitude IS NULL OR longitude IS NULL)
UNION ALL SELECT 'test_locations', 'null_coordinate',
    (SELECT count(*) FROM test_locations WHERE latitude IS NULL OR longitude IS NULL)
UNION ALL SELECT 'train_locations', 'unknown_customer',
    (SELECT count(*) FROM train_locations l WHERE l.customer_id IS NOT NULL
     AND l.customer_id NOT IN (SELECT customer_id FROM train_customers WHERE customer_id IS NOT NULL))
UNION ALL SELECT 'test_locations', 'unknown_customer',
    (SELECT count(*) FROM test_locations l WHERE l.customer_id IS NOT NULL
     AND l.customer_id NOT IN (SELECT customer_id FROM test_customers WHERE customer_id IS NOT NULL))
UNION ALL SELECT 'delivery_orders', 'null_order_id',
    (SELECT count(*) FROM delivery_orders WHERE order_id IS NULL)
UNION ALL SELECT 'delivery_orders', 'unknown_vendor',
    (SELECT count(*) FROM delivery_orders o WHERE o.vendor_id IS NOT NULL
     AND o.vendor_id NOT IN (SELECT id FROM merchants WHERE id IS NOT NULL))
UNION ALL SELECT 'delivery_orders', 'unknown_customer',
    (SELECT count(*) FROM delivery_orders o WHERE o.customer_id IS NOT NULL
     AND o.customer_id NOT IN (SELECT customer_id FROM train_customers WHERE customer_id IS NOT NULL
                               UNION SELECT customer_id FROM test_customers WHERE customer_id IS NOT NULL))
UNION ALL SELECT 'delivery_orders', 'negative_total',
    (SELECT count(*) FROM delivery_orders WHERE grand_total < 0)
UNION ALL SELECT 'delivery_orders', 'delivered_before_created',
    (SELECT count(*) FROM delivery_orders WHERE delivered_time < created_at)
UNION ALL SELECT 'merchants', 'repeated_id',
    (SELECT count(id) - count(DISTINCT id) FROM merchants)
