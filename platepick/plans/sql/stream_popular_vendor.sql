-- The vendor with the most rows carrying an order id, ties to the smaller id, and that count.
SELECT vendor_id, count(order_id) AS orders FROM delivery_orders
WHERE vendor_id IS NOT NULL GROUP BY vendor_id ORDER BY orders DESC, vendor_id LIMIT 1
