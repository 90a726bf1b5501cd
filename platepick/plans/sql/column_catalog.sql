-- Position, name and Spark SQL type name of every column of the six inputs.
SELECT table_name, ordinal_position::INTEGER AS position, column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'INTEGER' THEN 'int'
                      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
                      WHEN 'TIMESTAMP' THEN 'timestamp_ntz' WHEN 'BOOLEAN' THEN 'boolean'
                      WHEN 'DATE' THEN 'date' ELSE lower(data_type) END AS data_type
FROM information_schema.columns
WHERE table_name IN ('train_customers', 'test_customers', 'train_locations', 'test_locations',
                     'delivery_orders', 'merchants')
