-- Orders and revenue per vendor and UTC calendar day of the order time.
SELECT vendor_id, CAST(timezone('UTC', created_at) AS DATE) AS day,
       count(order_id) AS orders, coalesce(sum(grand_total), 0.0) AS revenue
FROM delivery_orders GROUP BY vendor_id, CAST(timezone('UTC', created_at) AS DATE)
