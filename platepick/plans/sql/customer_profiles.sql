-- Per customer of the interaction table: summed orders, mean spend per vendor, mean score.
WITH pairs AS (
    SELECT customer_id, vendor_id,
           count(order_id) AS order_count,
           coalesce(sum(grand_total), 0.0) AS total_spent,
           count(*) FILTER (WHERE is_favorite = 'Yes') AS favorite_count,
           coalesce(avg(vendor_rating), 0.0) AS avg_rating
    FROM delivery_orders
    WHERE customer_id IS NOT NULL AND vendor_id IS NOT NULL
    GROUP BY customer_id, vendor_id
), top AS (SELECT max(total_spent) AS m FROM pairs),
scored AS (
    SELECT pairs.*, 0.4::DOUBLE * order_count
           + 0.3::DOUBLE * (CASE WHEN m = 0 THEN NULL ELSE total_spent / m END)
           + 0.2::DOUBLE * favorite_count + 0.1::DOUBLE * (avg_rating / 5.0) AS interaction_score
    FROM pairs, top
)
SELECT customer_id, sum(order_count)::BIGINT AS order_count, avg(total_spent) AS total_spent,
       avg(interaction_score) AS interaction_score
FROM scored GROUP BY customer_id
