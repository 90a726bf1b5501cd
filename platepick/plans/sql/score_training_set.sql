-- One row per pair: the vendor's popularity rank, the pair's count and spend, the score label.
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
), per_vendor AS (SELECT vendor_id, sum(order_count) AS oc FROM scored GROUP BY vendor_id),
pop AS (
    SELECT vendor_id, (rank() OVER (ORDER BY oc) - 1
            + (count(*) OVER (PARTITION BY oc) + 1) / 2.0) / count(*) OVER () AS popularity_rank
    FROM per_vendor
)
SELECT s.customer_id, s.vendor_id, p.popularity_rank, s.order_count::DOUBLE AS order_count,
       s.total_spent::DOUBLE AS total_spent, s.interaction_score AS label
FROM scored s JOIN pop p USING (vendor_id)
