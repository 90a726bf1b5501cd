-- Every test location row gets the vendor with the most rows carrying an order id.
WITH counts AS (
    SELECT vendor_id, count(order_id) AS n FROM delivery_orders
    WHERE vendor_id IS NOT NULL GROUP BY vendor_id
), winner AS (SELECT vendor_id FROM counts ORDER BY n DESC, vendor_id LIMIT 1)
SELECT t.customer_id, t.location_number, w.vendor_id, 0::INTEGER AS target
FROM test_locations t, winner w
