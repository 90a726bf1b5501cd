-- Each test customer row with location numbers 0 to 6.
SELECT customer_id, n::BIGINT AS location_number
FROM test_customers, range(0, 7) AS r(n)
