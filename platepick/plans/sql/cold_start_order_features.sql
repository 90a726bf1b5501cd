-- Order features of every test customer row as the cold-start table sets them: all zero.
SELECT customer_id, 0::BIGINT AS total_orders, 0.0::DOUBLE AS total_spent,
       0.0::DOUBLE AS avg_order_value, 0::BIGINT AS unique_vendors, 0::BIGINT AS favorite_vendor,
       0::BIGINT AS num_ratings_given, 0.0::DOUBLE AS favorite_rate, 0.0::DOUBLE AS rating_rate
FROM test_customers
