-- Eighteen per-customer order statistics; NULL results become 0 (favourite vendor -1).
WITH agg AS (
    SELECT customer_id,
           count(order_id) AS total_orders,
           avg(grand_total) AS avg_order_value, stddev_samp(grand_total) AS std_order_value,
           sum(grand_total) AS total_spent, min(grand_total) AS min_order_value,
           max(grand_total) AS max_order_value,
           avg(item_count) AS avg_items_per_order, sum(item_count) AS total_items,
           count(DISTINCT vendor_id) AS unique_vendors,
           avg(deliverydistance) AS avg_delivery_distance,
           stddev_samp(deliverydistance) AS std_delivery_distance,
           avg(preparationtime) AS avg_prep_time, stddev_samp(preparationtime) AS std_prep_time,
           avg(vendor_rating) AS avg_vendor_rating, count(vendor_rating) AS num_ratings_given,
           avg(driver_rating) AS avg_driver_rating
    FROM delivery_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
), fav AS (
    SELECT customer_id, vendor_id AS favorite_vendor FROM (
        SELECT customer_id, vendor_id, row_number() OVER (
            PARTITION BY customer_id ORDER BY count(*) DESC, vendor_id) AS rn
        FROM delivery_orders WHERE customer_id IS NOT NULL AND vendor_id IS NOT NULL
        GROUP BY customer_id, vendor_id) WHERE rn = 1
), loc AS (
    SELECT customer_id, "LOCATION_NUMBER" AS primary_location FROM (
        SELECT customer_id, "LOCATION_NUMBER", row_number() OVER (
            PARTITION BY customer_id ORDER BY count(*) DESC, "LOCATION_NUMBER") AS rn
        FROM delivery_orders WHERE customer_id IS NOT NULL AND "LOCATION_NUMBER" IS NOT NULL
        GROUP BY customer_id, "LOCATION_NUMBER") WHERE rn = 1
)
SELECT a.customer_id, total_orders,
       coalesce(avg_order_value, 0.0) AS avg_order_value,
       coalesce(std_order_value, 0.0) AS std_order_value,
       coalesce(total_spent, 0.0) AS total_spent,
       coalesce(min_order_value, 0.0) AS min_order_value,
       coalesce(max_order_value, 0.0) AS max_order_value,
       coalesce(avg_items_per_order, 0.0) AS avg_items_per_order,
       coalesce(total_items, 0.0) AS total_items,
       unique_vendors, coalesce(favorite_vendor, -1) AS favorite_vendor,
       coalesce(avg_delivery_distance, 0.0) AS avg_delivery_distance,
       coalesce(std_delivery_distance, 0.0) AS std_delivery_distance,
       coalesce(avg_prep_time, 0.0) AS avg_prep_time,
       coalesce(std_prep_time, 0.0) AS std_prep_time,
       coalesce(avg_vendor_rating, 0.0) AS avg_vendor_rating, num_ratings_given,
       coalesce(avg_driver_rating, 0.0) AS avg_driver_rating,
       coalesce(primary_location, 0) AS primary_location
FROM agg a LEFT JOIN fav USING (customer_id) LEFT JOIN loc USING (customer_id)
