-- Per column: count; moments and exact quartiles of numbers; distinct count, most
-- frequent value (ties to the smallest) and its count otherwise.
SELECT 'train_customers' AS table_name, 'customer_id' AS column_name, count("customer_id") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "customer_id") AS unique, (SELECT v FROM (SELECT "customer_id" AS v, count(*) AS n FROM train_customers WHERE "customer_id" IS NOT NULL GROUP BY "customer_id" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM train_customers WHERE "customer_id" IS NOT NULL GROUP BY "customer_id")) AS freq FROM train_customers
UNION ALL
SELECT 'train_customers' AS table_name, 'gender' AS column_name, count("gender") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "gender") AS unique, (SELECT v FROM (SELECT "gender" AS v, count(*) AS n FROM train_customers WHERE "gender" IS NOT NULL GROUP BY "gender" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM train_customers WHERE "gender" IS NOT NULL GROUP BY "gender")) AS freq FROM train_customers
UNION ALL
SELECT 'train_customers' AS table_name, 'dob' AS column_name, count("dob") AS count, avg("dob"::DOUBLE) AS mean, stddev_samp("dob"::DOUBLE) AS std, min("dob"::DOUBLE) AS min, quantile_cont("dob"::DOUBLE, 0.25) AS q25, quantile_cont("dob"::DOUBLE, 0.5) AS q50, quantile_cont("dob"::DOUBLE, 0.75) AS q75, max("dob"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM train_customers
UNION ALL
SELECT 'train_customers' AS table_name, 'status' AS column_name, count("status") AS count, avg("status"::DOUBLE) AS mean, stddev_samp("status"::DOUBLE) AS std, min("status"::DOUBLE) AS min, quantile_cont("status"::DOUBLE, 0.25) AS q25, quantile_cont("status"::DOUBLE, 0.5) AS q50, quantile_cont("status"::DOUBLE, 0.75) AS q75, max("status"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM train_customers
UNION ALL
SELECT 'train_customers' AS table_name, 'verified' AS column_name, count("verified") AS count, avg("verified"::DOUBLE) AS mean, stddev_samp("verified"::DOUBLE) AS std, min("verified"::DOUBLE) AS min, quantile_cont("verified"::DOUBLE, 0.25) AS q25, quantile_cont("verified"::DOUBLE, 0.5) AS q50, quantile_cont("verified"::DOUBLE, 0.75) AS q75, max("verified"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM train_customers
UNION ALL
SELECT 'train_customers' AS table_name, 'language' AS column_name, count("language") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "language") AS unique, (SELECT v FROM (SELECT "language" AS v, count(*) AS n FROM train_customers WHERE "language" IS NOT NULL GROUP BY "language" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM train_customers WHERE "language" IS NOT NULL GROUP BY "language")) AS freq FROM train_customers
UNION ALL
SELECT 'train_customers' AS table_name, 'created_at' AS column_name, count("created_at") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "created_at") AS unique, (SELECT v FROM (SELECT "created_at" AS v, count(*) AS n FROM train_customers WHERE "created_at" IS NOT NULL GROUP BY "created_at" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM train_customers WHERE "created_at" IS NOT NULL GROUP BY "created_at")) AS freq FROM train_customers
UNION ALL
SELECT 'train_customers' AS table_name, 'updated_at' AS column_name, count("updated_at") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "updated_at") AS unique, (SELECT v FROM (SELECT "updated_at" AS v, count(*) AS n FROM train_customers WHERE "updated_at" IS NOT NULL GROUP BY "updated_at" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM train_customers WHERE "updated_at" IS NOT NULL GROUP BY "updated_at")) AS freq FROM train_customers
UNION ALL
SELECT 'test_customers' AS table_name, 'customer_id' AS column_name, count("customer_id") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "customer_id") AS unique, (SELECT v FROM (SELECT "customer_id" AS v, count(*) AS n FROM test_customers WHERE "customer_id" IS NOT NULL GROUP BY "customer_id" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM test_customers WHERE "customer_id" IS NOT NULL GROUP BY "customer_id")) AS freq FROM test_customers
UNION ALL
SELECT 'test_customers' AS table_name, 'gender' AS column_name, count("gender") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "gender") AS unique, (SELECT v FROM (SELECT "gender" AS v, count(*) AS n FROM test_customers WHERE "gender" IS NOT NULL GROUP BY "gender" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM test_customers WHERE "gender" IS NOT NULL GROUP BY "gender")) AS freq FROM test_customers
UNION ALL
SELECT 'test_customers' AS table_name, 'dob' AS column_name, count("dob") AS count, avg("dob"::DOUBLE) AS mean, stddev_samp("dob"::DOUBLE) AS std, min("dob"::DOUBLE) AS min, quantile_cont("dob"::DOUBLE, 0.25) AS q25, quantile_cont("dob"::DOUBLE, 0.5) AS q50, quantile_cont("dob"::DOUBLE, 0.75) AS q75, max("dob"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM test_customers
UNION ALL
SELECT 'test_customers' AS table_name, 'status' AS column_name, count("status") AS count, avg("status"::DOUBLE) AS mean, stddev_samp("status"::DOUBLE) AS std, min("status"::DOUBLE) AS min, quantile_cont("status"::DOUBLE, 0.25) AS q25, quantile_cont("status"::DOUBLE, 0.5) AS q50, quantile_cont("status"::DOUBLE, 0.75) AS q75, max("status"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM test_customers
UNION ALL
SELECT 'test_customers' AS table_name, 'verified' AS column_name, count("verified") AS count, avg("verified"::DOUBLE) AS mean, stddev_samp("verified"::DOUBLE) AS std, min("verified"::DOUBLE) AS min, quantile_cont("verified"::DOUBLE, 0.25) AS q25, quantile_cont("verified"::DOUBLE, 0.5) AS q50, quantile_cont("verified"::DOUBLE, 0.75) AS q75, max("verified"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM test_customers
UNION ALL
SELECT 'test_customers' AS table_name, 'language' AS column_name, count("language") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "language") AS unique, (SELECT v FROM (SELECT "language" AS v, count(*) AS n FROM test_customers WHERE "language" IS NOT NULL GROUP BY "language" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM test_customers WHERE "language" IS NOT NULL GROUP BY "language")) AS freq FROM test_customers
UNION ALL
SELECT 'test_customers' AS table_name, 'created_at' AS column_name, count("created_at") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "created_at") AS unique, (SELECT v FROM (SELECT "created_at" AS v, count(*) AS n FROM test_customers WHERE "created_at" IS NOT NULL GROUP BY "created_at" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM test_customers WHERE "created_at" IS NOT NULL GROUP BY "created_at")) AS freq FROM test_customers
UNION ALL
SELECT 'test_customers' AS table_name, 'updated_at' AS column_name, count("updated_at") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "updated_at") AS unique, (SELECT v FROM (SELECT "updated_at" AS v, count(*) AS n FROM test_customers WHERE "updated_at" IS NOT NULL GROUP BY "updated_at" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM test_customers WHERE "updated_at" IS NOT NULL GROUP BY "updated_at")) AS freq FROM test_customers
UNION ALL
SELECT 'train_locations' AS table_name, 'customer_id' AS column_name, count("customer_id") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "customer_id") AS unique, (SELECT v FROM (SELECT "customer_id" AS v, count(*) AS n FROM train_locations WHERE "customer_id" IS NOT NULL GROUP BY "customer_id" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM train_locations WHERE "customer_id" IS NOT NULL GROUP BY "customer_id")) AS freq FROM train_locations
UNION ALL
SELECT 'train_locations' AS table_name, 'location_number' AS column_name, count("location_number") AS count, avg("location_number"::DOUBLE) AS mean, stddev_samp("location_number"::DOUBLE) AS std, min("location_number"::DOUBLE) AS min, quantile_cont("location_number"::DOUBLE, 0.25) AS q25, quantile_cont("location_number"::DOUBLE, 0.5) AS q50, quantile_cont("location_number"::DOUBLE, 0.75) AS q75, max("location_number"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM train_locations
UNION ALL
SELECT 'train_locations' AS table_name, 'location_type' AS column_name, count("location_type") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "location_type") AS unique, (SELECT v FROM (SELECT "location_type" AS v, count(*) AS n FROM train_locations WHERE "location_type" IS NOT NULL GROUP BY "location_type" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM train_locations WHERE "location_type" IS NOT NULL GROUP BY "location_type")) AS freq FROM train_locations
UNION ALL
SELECT 'train_locations' AS table_name, 'latitude' AS column_name, count("latitude") AS count, avg("latitude"::DOUBLE) AS mean, stddev_samp("latitude"::DOUBLE) AS std, min("latitude"::DOUBLE) AS min, quantile_cont("latitude"::DOUBLE, 0.25) AS q25, quantile_cont("latitude"::DOUBLE, 0.5) AS q50, quantile_cont("latitude"::DOUBLE, 0.75) AS q75, max("latitude"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM train_locations
UNION ALL
SELECT 'train_locations' AS table_name, 'longitude' AS column_name, count("longitude") AS count, avg("longitude"::DOUBLE) AS mean, stddev_samp("longitude"::DOUBLE) AS std, min("longitude"::DOUBLE) AS min, quantile_cont("longitude"::DOUBLE, 0.25) AS q25, quantile_cont("longitude"::DOUBLE, 0.5) AS q50, quantile_cont("longitude"::DOUBLE, 0.75) AS q75, max("longitude"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM train_locations
UNION ALL
SELECT 'test_locations' AS table_name, 'customer_id' AS column_name, count("customer_id") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "customer_id") AS unique, (SELECT v FROM (SELECT "customer_id" AS v, count(*) AS n FROM test_locations WHERE "customer_id" IS NOT NULL GROUP BY "customer_id" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM test_locations WHERE "customer_id" IS NOT NULL GROUP BY "customer_id")) AS freq FROM test_locations
UNION ALL
SELECT 'test_locations' AS table_name, 'location_number' AS column_name, count("location_number") AS count, avg("location_number"::DOUBLE) AS mean, stddev_samp("location_number"::DOUBLE) AS std, min("location_number"::DOUBLE) AS min, quantile_cont("location_number"::DOUBLE, 0.25) AS q25, quantile_cont("location_number"::DOUBLE, 0.5) AS q50, quantile_cont("location_number"::DOUBLE, 0.75) AS q75, max("location_number"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM test_locations
UNION ALL
SELECT 'test_locations' AS table_name, 'location_type' AS column_name, count("location_type") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "location_type") AS unique, (SELECT v FROM (SELECT "location_type" AS v, count(*) AS n FROM test_locations WHERE "location_type" IS NOT NULL GROUP BY "location_type" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM test_locations WHERE "location_type" IS NOT NULL GROUP BY "location_type")) AS freq FROM test_locations
UNION ALL
SELECT 'test_locations' AS table_name, 'latitude' AS column_name, count("latitude") AS count, avg("latitude"::DOUBLE) AS mean, stddev_samp("latitude"::DOUBLE) AS std, min("latitude"::DOUBLE) AS min, quantile_cont("latitude"::DOUBLE, 0.25) AS q25, quantile_cont("latitude"::DOUBLE, 0.5) AS q50, quantile_cont("latitude"::DOUBLE, 0.75) AS q75, max("latitude"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM test_locations
UNION ALL
SELECT 'test_locations' AS table_name, 'longitude' AS column_name, count("longitude") AS count, avg("longitude"::DOUBLE) AS mean, stddev_samp("longitude"::DOUBLE) AS std, min("longitude"::DOUBLE) AS min, quantile_cont("longitude"::DOUBLE, 0.25) AS q25, quantile_cont("longitude"::DOUBLE, 0.5) AS q50, quantile_cont("longitude"::DOUBLE, 0.75) AS q75, max("longitude"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM test_locations
UNION ALL
SELECT 'delivery_orders' AS table_name, 'order_id' AS column_name, count("order_id") AS count, avg("order_id"::DOUBLE) AS mean, stddev_samp("order_id"::DOUBLE) AS std, min("order_id"::DOUBLE) AS min, quantile_cont("order_id"::DOUBLE, 0.25) AS q25, quantile_cont("order_id"::DOUBLE, 0.5) AS q50, quantile_cont("order_id"::DOUBLE, 0.75) AS q75, max("order_id"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'customer_id' AS column_name, count("customer_id") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "customer_id") AS unique, (SELECT v FROM (SELECT "customer_id" AS v, count(*) AS n FROM delivery_orders WHERE "customer_id" IS NOT NULL GROUP BY "customer_id" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM delivery_orders WHERE "customer_id" IS NOT NULL GROUP BY "customer_id")) AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'vendor_id' AS column_name, count("vendor_id") AS count, avg("vendor_id"::DOUBLE) AS mean, stddev_samp("vendor_id"::DOUBLE) AS std, min("vendor_id"::DOUBLE) AS min, quantile_cont("vendor_id"::DOUBLE, 0.25) AS q25, quantile_cont("vendor_id"::DOUBLE, 0.5) AS q50, quantile_cont("vendor_id"::DOUBLE, 0.75) AS q75, max("vendor_id"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'item_count' AS column_name, count("item_count") AS count, avg("item_count"::DOUBLE) AS mean, stddev_samp("item_count"::DOUBLE) AS std, min("item_count"::DOUBLE) AS min, quantile_cont("item_count"::DOUBLE, 0.25) AS q25, quantile_cont("item_count"::DOUBLE, 0.5) AS q50, quantile_cont("item_count"::DOUBLE, 0.75) AS q75, max("item_count"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'grand_total' AS column_name, count("grand_total") AS count, avg("grand_total"::DOUBLE) AS mean, stddev_samp("grand_total"::DOUBLE) AS std, min("grand_total"::DOUBLE) AS min, quantile_cont("grand_total"::DOUBLE, 0.25) AS q25, quantile_cont("grand_total"::DOUBLE, 0.5) AS q50, quantile_cont("grand_total"::DOUBLE, 0.75) AS q75, max("grand_total"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'payment_mode' AS column_name, count("payment_mode") AS count, avg("payment_mode"::DOUBLE) AS mean, stddev_samp("payment_mode"::DOUBLE) AS std, min("payment_mode"::DOUBLE) AS min, quantile_cont("payment_mode"::DOUBLE, 0.25) AS q25, quantile_cont("payment_mode"::DOUBLE, 0.5) AS q50, quantile_cont("payment_mode"::DOUBLE, 0.75) AS q75, max("payment_mode"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'promo_code' AS column_name, count("promo_code") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "promo_code") AS unique, (SELECT v FROM (SELECT "promo_code" AS v, count(*) AS n FROM delivery_orders WHERE "promo_code" IS NOT NULL GROUP BY "promo_code" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM delivery_orders WHERE "promo_code" IS NOT NULL GROUP BY "promo_code")) AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'vendor_discount_amount' AS column_name, count("vendor_discount_amount") AS count, avg("vendor_discount_amount"::DOUBLE) AS mean, stddev_samp("vendor_discount_amount"::DOUBLE) AS std, min("vendor_discount_amount"::DOUBLE) AS min, quantile_cont("vendor_discount_amount"::DOUBLE, 0.25) AS q25, quantile_cont("vendor_discount_amount"::DOUBLE, 0.5) AS q50, quantile_cont("vendor_discount_amount"::DOUBLE, 0.75) AS q75, max("vendor_discount_amount"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'promo_code_discount_percentage' AS column_name, count("promo_code_discount_percentage") AS count, avg("promo_code_discount_percentage"::DOUBLE) AS mean, stddev_samp("promo_code_discount_percentage"::DOUBLE) AS std, min("promo_code_discount_percentage"::DOUBLE) AS min, quantile_cont("promo_code_discount_percentage"::DOUBLE, 0.25) AS q25, quantile_cont("promo_code_discount_percentage"::DOUBLE, 0.5) AS q50, quantile_cont("promo_code_discount_percentage"::DOUBLE, 0.75) AS q75, max("promo_code_discount_percentage"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'is_favorite' AS column_name, count("is_favorite") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "is_favorite") AS unique, (SELECT v FROM (SELECT "is_favorite" AS v, count(*) AS n FROM delivery_orders WHERE "is_favorite" IS NOT NULL GROUP BY "is_favorite" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM delivery_orders WHERE "is_favorite" IS NOT NULL GROUP BY "is_favorite")) AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'is_rated' AS column_name, count("is_rated") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "is_rated") AS unique, (SELECT v FROM (SELECT "is_rated" AS v, count(*) AS n FROM delivery_orders WHERE "is_rated" IS NOT NULL GROUP BY "is_rated" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM delivery_orders WHERE "is_rated" IS NOT NULL GROUP BY "is_rated")) AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'vendor_rating' AS column_name, count("vendor_rating") AS count, avg("vendor_rating"::DOUBLE) AS mean, stddev_samp("vendor_rating"::DOUBLE) AS std, min("vendor_rating"::DOUBLE) AS min, quantile_cont("vendor_rating"::DOUBLE, 0.25) AS q25, quantile_cont("vendor_rating"::DOUBLE, 0.5) AS q50, quantile_cont("vendor_rating"::DOUBLE, 0.75) AS q75, max("vendor_rating"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'driver_rating' AS column_name, count("driver_rating") AS count, avg("driver_rating"::DOUBLE) AS mean, stddev_samp("driver_rating"::DOUBLE) AS std, min("driver_rating"::DOUBLE) AS min, quantile_cont("driver_rating"::DOUBLE, 0.25) AS q25, quantile_cont("driver_rating"::DOUBLE, 0.5) AS q50, quantile_cont("driver_rating"::DOUBLE, 0.75) AS q75, max("driver_rating"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'deliverydistance' AS column_name, count("deliverydistance") AS count, avg("deliverydistance"::DOUBLE) AS mean, stddev_samp("deliverydistance"::DOUBLE) AS std, min("deliverydistance"::DOUBLE) AS min, quantile_cont("deliverydistance"::DOUBLE, 0.25) AS q25, quantile_cont("deliverydistance"::DOUBLE, 0.5) AS q50, quantile_cont("deliverydistance"::DOUBLE, 0.75) AS q75, max("deliverydistance"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'preparationtime' AS column_name, count("preparationtime") AS count, avg("preparationtime"::DOUBLE) AS mean, stddev_samp("preparationtime"::DOUBLE) AS std, min("preparationtime"::DOUBLE) AS min, quantile_cont("preparationtime"::DOUBLE, 0.25) AS q25, quantile_cont("preparationtime"::DOUBLE, 0.5) AS q50, quantile_cont("preparationtime"::DOUBLE, 0.75) AS q75, max("preparationtime"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'created_at' AS column_name, count("created_at") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "created_at") AS unique, (SELECT strftime(timezone('UTC', v), '%Y-%m-%d %H:%M:%S') FROM (SELECT "created_at" AS v, count(*) AS n FROM delivery_orders WHERE "created_at" IS NOT NULL GROUP BY "created_at" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM delivery_orders WHERE "created_at" IS NOT NULL GROUP BY "created_at")) AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'delivered_time' AS column_name, count("delivered_time") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "delivered_time") AS unique, (SELECT strftime(timezone('UTC', v), '%Y-%m-%d %H:%M:%S') FROM (SELECT "delivered_time" AS v, count(*) AS n FROM delivery_orders WHERE "delivered_time" IS NOT NULL GROUP BY "delivered_time" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM delivery_orders WHERE "delivered_time" IS NOT NULL GROUP BY "delivered_time")) AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'LOCATION_NUMBER' AS column_name, count("LOCATION_NUMBER") AS count, avg("LOCATION_NUMBER"::DOUBLE) AS mean, stddev_samp("LOCATION_NUMBER"::DOUBLE) AS std, min("LOCATION_NUMBER"::DOUBLE) AS min, quantile_cont("LOCATION_NUMBER"::DOUBLE, 0.25) AS q25, quantile_cont("LOCATION_NUMBER"::DOUBLE, 0.5) AS q50, quantile_cont("LOCATION_NUMBER"::DOUBLE, 0.75) AS q75, max("LOCATION_NUMBER"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM delivery_orders
UNION ALL
SELECT 'delivery_orders' AS table_name, 'LOCATION_TYPE' AS column_name, count("LOCATION_TYPE") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "LOCATION_TYPE") AS unique, (SELECT v FROM (SELECT "LOCATION_TYPE" AS v, count(*) AS n FROM delivery_orders WHERE "LOCATION_TYPE" IS NOT NULL GROUP BY "LOCATION_TYPE" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM delivery_orders WHERE "LOCATION_TYPE" IS NOT NULL GROUP BY "LOCATION_TYPE")) AS freq FROM delivery_orders
UNION ALL
SELECT 'merchants' AS table_name, 'id' AS column_name, count("id") AS count, avg("id"::DOUBLE) AS mean, stddev_samp("id"::DOUBLE) AS std, min("id"::DOUBLE) AS min, quantile_cont("id"::DOUBLE, 0.25) AS q25, quantile_cont("id"::DOUBLE, 0.5) AS q50, quantile_cont("id"::DOUBLE, 0.75) AS q75, max("id"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'latitude' AS column_name, count("latitude") AS count, avg("latitude"::DOUBLE) AS mean, stddev_samp("latitude"::DOUBLE) AS std, min("latitude"::DOUBLE) AS min, quantile_cont("latitude"::DOUBLE, 0.25) AS q25, quantile_cont("latitude"::DOUBLE, 0.5) AS q50, quantile_cont("latitude"::DOUBLE, 0.75) AS q75, max("latitude"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'longitude' AS column_name, count("longitude") AS count, avg("longitude"::DOUBLE) AS mean, stddev_samp("longitude"::DOUBLE) AS std, min("longitude"::DOUBLE) AS min, quantile_cont("longitude"::DOUBLE, 0.25) AS q25, quantile_cont("longitude"::DOUBLE, 0.5) AS q50, quantile_cont("longitude"::DOUBLE, 0.75) AS q75, max("longitude"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'vendor_category_en' AS column_name, count("vendor_category_en") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "vendor_category_en") AS unique, (SELECT v FROM (SELECT "vendor_category_en" AS v, count(*) AS n FROM merchants WHERE "vendor_category_en" IS NOT NULL GROUP BY "vendor_category_en" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM merchants WHERE "vendor_category_en" IS NOT NULL GROUP BY "vendor_category_en")) AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'vendor_category_id' AS column_name, count("vendor_category_id") AS count, avg("vendor_category_id"::DOUBLE) AS mean, stddev_samp("vendor_category_id"::DOUBLE) AS std, min("vendor_category_id"::DOUBLE) AS min, quantile_cont("vendor_category_id"::DOUBLE, 0.25) AS q25, quantile_cont("vendor_category_id"::DOUBLE, 0.5) AS q50, quantile_cont("vendor_category_id"::DOUBLE, 0.75) AS q75, max("vendor_category_id"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'delivery_charge' AS column_name, count("delivery_charge") AS count, avg("delivery_charge"::DOUBLE) AS mean, stddev_samp("delivery_charge"::DOUBLE) AS std, min("delivery_charge"::DOUBLE) AS min, quantile_cont("delivery_charge"::DOUBLE, 0.25) AS q25, quantile_cont("delivery_charge"::DOUBLE, 0.5) AS q50, quantile_cont("delivery_charge"::DOUBLE, 0.75) AS q75, max("delivery_charge"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'serving_distance' AS column_name, count("serving_distance") AS count, avg("serving_distance"::DOUBLE) AS mean, stddev_samp("serving_distance"::DOUBLE) AS std, min("serving_distance"::DOUBLE) AS min, quantile_cont("serving_distance"::DOUBLE, 0.25) AS q25, quantile_cont("serving_distance"::DOUBLE, 0.5) AS q50, quantile_cont("serving_distance"::DOUBLE, 0.75) AS q75, max("serving_distance"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'is_open' AS column_name, count("is_open") AS count, avg("is_open"::DOUBLE) AS mean, stddev_samp("is_open"::DOUBLE) AS std, min("is_open"::DOUBLE) AS min, quantile_cont("is_open"::DOUBLE, 0.25) AS q25, quantile_cont("is_open"::DOUBLE, 0.5) AS q50, quantile_cont("is_open"::DOUBLE, 0.75) AS q75, max("is_open"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'opening_time' AS column_name, count("opening_time") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "opening_time") AS unique, (SELECT v FROM (SELECT "opening_time" AS v, count(*) AS n FROM merchants WHERE "opening_time" IS NOT NULL GROUP BY "opening_time" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM merchants WHERE "opening_time" IS NOT NULL GROUP BY "opening_time")) AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'prepration_time' AS column_name, count("prepration_time") AS count, avg("prepration_time"::DOUBLE) AS mean, stddev_samp("prepration_time"::DOUBLE) AS std, min("prepration_time"::DOUBLE) AS min, quantile_cont("prepration_time"::DOUBLE, 0.25) AS q25, quantile_cont("prepration_time"::DOUBLE, 0.5) AS q50, quantile_cont("prepration_time"::DOUBLE, 0.75) AS q75, max("prepration_time"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'commission' AS column_name, count("commission") AS count, avg("commission"::DOUBLE) AS mean, stddev_samp("commission"::DOUBLE) AS std, min("commission"::DOUBLE) AS min, quantile_cont("commission"::DOUBLE, 0.25) AS q25, quantile_cont("commission"::DOUBLE, 0.5) AS q50, quantile_cont("commission"::DOUBLE, 0.75) AS q75, max("commission"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'discount_percentage' AS column_name, count("discount_percentage") AS count, avg("discount_percentage"::DOUBLE) AS mean, stddev_samp("discount_percentage"::DOUBLE) AS std, min("discount_percentage"::DOUBLE) AS min, quantile_cont("discount_percentage"::DOUBLE, 0.25) AS q25, quantile_cont("discount_percentage"::DOUBLE, 0.5) AS q50, quantile_cont("discount_percentage"::DOUBLE, 0.75) AS q75, max("discount_percentage"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'status' AS column_name, count("status") AS count, avg("status"::DOUBLE) AS mean, stddev_samp("status"::DOUBLE) AS std, min("status"::DOUBLE) AS min, quantile_cont("status"::DOUBLE, 0.25) AS q25, quantile_cont("status"::DOUBLE, 0.5) AS q50, quantile_cont("status"::DOUBLE, 0.75) AS q75, max("status"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'verified' AS column_name, count("verified") AS count, avg("verified"::DOUBLE) AS mean, stddev_samp("verified"::DOUBLE) AS std, min("verified"::DOUBLE) AS min, quantile_cont("verified"::DOUBLE, 0.25) AS q25, quantile_cont("verified"::DOUBLE, 0.5) AS q50, quantile_cont("verified"::DOUBLE, 0.75) AS q75, max("verified"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'rank' AS column_name, count("rank") AS count, avg("rank"::DOUBLE) AS mean, stddev_samp("rank"::DOUBLE) AS std, min("rank"::DOUBLE) AS min, quantile_cont("rank"::DOUBLE, 0.25) AS q25, quantile_cont("rank"::DOUBLE, 0.5) AS q50, quantile_cont("rank"::DOUBLE, 0.75) AS q75, max("rank"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'language' AS column_name, count("language") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "language") AS unique, (SELECT v FROM (SELECT "language" AS v, count(*) AS n FROM merchants WHERE "language" IS NOT NULL GROUP BY "language" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM merchants WHERE "language" IS NOT NULL GROUP BY "language")) AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'vendor_rating' AS column_name, count("vendor_rating") AS count, avg("vendor_rating"::DOUBLE) AS mean, stddev_samp("vendor_rating"::DOUBLE) AS std, min("vendor_rating"::DOUBLE) AS min, quantile_cont("vendor_rating"::DOUBLE, 0.25) AS q25, quantile_cont("vendor_rating"::DOUBLE, 0.5) AS q50, quantile_cont("vendor_rating"::DOUBLE, 0.75) AS q75, max("vendor_rating"::DOUBLE) AS max, NULL::BIGINT AS unique, NULL::VARCHAR AS top, NULL::BIGINT AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'primary_tags' AS column_name, count("primary_tags") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "primary_tags") AS unique, (SELECT v FROM (SELECT "primary_tags" AS v, count(*) AS n FROM merchants WHERE "primary_tags" IS NOT NULL GROUP BY "primary_tags" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM merchants WHERE "primary_tags" IS NOT NULL GROUP BY "primary_tags")) AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'vendor_tag' AS column_name, count("vendor_tag") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "vendor_tag") AS unique, (SELECT v FROM (SELECT "vendor_tag" AS v, count(*) AS n FROM merchants WHERE "vendor_tag" IS NOT NULL GROUP BY "vendor_tag" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM merchants WHERE "vendor_tag" IS NOT NULL GROUP BY "vendor_tag")) AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'vendor_tag_name' AS column_name, count("vendor_tag_name") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "vendor_tag_name") AS unique, (SELECT v FROM (SELECT "vendor_tag_name" AS v, count(*) AS n FROM merchants WHERE "vendor_tag_name" IS NOT NULL GROUP BY "vendor_tag_name" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM merchants WHERE "vendor_tag_name" IS NOT NULL GROUP BY "vendor_tag_name")) AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'created_at' AS column_name, count("created_at") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "created_at") AS unique, (SELECT strftime(timezone('UTC', v), '%Y-%m-%d %H:%M:%S') FROM (SELECT "created_at" AS v, count(*) AS n FROM merchants WHERE "created_at" IS NOT NULL GROUP BY "created_at" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM merchants WHERE "created_at" IS NOT NULL GROUP BY "created_at")) AS freq FROM merchants
UNION ALL
SELECT 'merchants' AS table_name, 'updated_at' AS column_name, count("updated_at") AS count, NULL::DOUBLE AS mean, NULL::DOUBLE AS std, NULL::DOUBLE AS min, NULL::DOUBLE AS q25, NULL::DOUBLE AS q50, NULL::DOUBLE AS q75, NULL::DOUBLE AS max, count(DISTINCT "updated_at") AS unique, (SELECT strftime(timezone('UTC', v), '%Y-%m-%d %H:%M:%S') FROM (SELECT "updated_at" AS v, count(*) AS n FROM merchants WHERE "updated_at" IS NOT NULL GROUP BY "updated_at" ORDER BY n DESC, v LIMIT 1)) AS top, (SELECT max(n) FROM (SELECT count(*) AS n FROM merchants WHERE "updated_at" IS NOT NULL GROUP BY "updated_at")) AS freq FROM merchants
