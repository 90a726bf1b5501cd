-- The ten vendors with the most order rows, ties to the smaller id.
SELECT vendor_id, count(*) AS orders,
       (row_number() OVER (ORDER BY count(*) DESC, vendor_id))::INTEGER AS rank
FROM delivery_orders WHERE vendor_id IS NOT NULL GROUP BY vendor_id
ORDER BY orders DESC, vendor_id LIMIT 10
