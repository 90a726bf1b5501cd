-- The requests: every raw test location row.
SELECT customer_id, location_number FROM test_locations
