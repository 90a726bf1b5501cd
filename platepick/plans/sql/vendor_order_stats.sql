-- Seven per-vendor order statistics; NULL results become 0.
SELECT vendor_id,
       count(order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       coalesce(avg(grand_total), 0.0) AS avg_order_value,
       coalesce(sum(grand_total), 0.0) AS total_revenue,
       coalesce(avg(vendor_rating), 0.0) AS avg_customer_rating,
       count(*) FILTER (WHERE is_favorite = 'Yes') AS total_favorites,
       coalesce(avg(deliverydistance), 0.0) AS avg_delivery_distance
FROM delivery_orders WHERE vendor_id IS NOT NULL GROUP BY vendor_id
