-- Rows and columns of each raw input table.
SELECT 'train_customers' AS table_name, (SELECT count(*) FROM train_customers) AS rows,
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'train_customers')::INTEGER AS columns
UNION ALL SELECT 'test_customers', (SELECT count(*) FROM test_customers),
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'test_customers')::INTEGER
UNION ALL SELECT 'train_locations', (SELECT count(*) FROM train_locations),
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'train_locations')::INTEGER
UNION ALL SELECT 'test_locations', (SELECT count(*) FROM test_locations),
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'test_locations')::INTEGER
UNION ALL SELECT 'delivery_orders', (SELECT count(*) FROM delivery_orders),
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'delivery_orders')::INTEGER
UNION ALL SELECT 'merchants', (SELECT count(*) FROM merchants),
       (SELECT count(*) FROM information_schema.columns WHERE table_name = 'merchants')::INTEGER
