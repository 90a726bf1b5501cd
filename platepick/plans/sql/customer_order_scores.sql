-- Derived per-customer scores over the per-customer statistics table.
WITH agg AS (
    SELECT customer_id,
           count(order_id) AS total_orders,
           coalesce(avg(grand_total), 0.0) AS avg_order_value,
           coalesce(sum(grand_total), 0.0) AS total_spent,
           count(DISTINCT vendor_id) AS unique_vendors,
           count(vendor_rating) AS num_ratings_given,
           (count(*) FILTER (WHERE is_favorite = 'Yes'))::DOUBLE / count(*) AS favorite_rate,
           (count(*) FILTER (WHERE is_rated = 'Yes'))::DOUBLE / count(*) AS rating_rate
    FROM delivery_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
), stats AS (
    SELECT max(total_orders) AS max_orders, quantile_cont(avg_order_value, 0.5) AS median_value,
           quantile_cont(total_spent, 0.8) AS spend_cut
    FROM agg
)
SELECT customer_id,
       CASE WHEN max_orders = 0 THEN NULL ELSE total_orders::DOUBLE / max_orders END AS order_frequency,
       CASE WHEN median_value = 0 THEN NULL ELSE avg_order_value / median_value END
           AS avg_order_value_normalized,
       CASE WHEN total_spent > spend_cut THEN 1 ELSE 0 END::INTEGER AS is_high_value_customer,
       total_orders::DOUBLE / (unique_vendors + 1) AS vendor_loyalty,
       CASE WHEN num_ratings_given > 0 THEN 1 ELSE 0 END::INTEGER AS rating_activity,
       favorite_rate, rating_rate
FROM agg, stats
