-- Per vendor of the interaction table: totals and average-rank percentile ranks.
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
), per_vendor AS (
    SELECT vendor_id, sum(order_count)::BIGINT AS order_count, avg(interaction_score) AS interaction_score,
           sum(total_spent) AS total_spent
    FROM scored GROUP BY vendor_id
), pop AS (
    SELECT vendor_id,
           (rank() OVER (ORDER BY order_count) - 1
            + (count(*) OVER (PARTITION BY order_count) + 1) / 2.0) / count(*) OVER () AS popularity_rank
    FROM per_vendor
), qual AS (
    SELECT vendor_id,
           (rank() OVER (ORDER BY round(interaction_score, 6)) - 1
            + (count(*) OVER (PARTITION BY round(interaction_score, 6)) + 1) / 2.0)
           / count(*) OVER () AS quality_score
    FROM per_vendor WHERE interaction_score IS NOT NULL
)
SELECT p.vendor_id, p.order_count, p.interaction_score, p.total_spent, pop.popularity_rank,
       qual.quality_score
FROM per_vendor p JOIN pop USING (vendor_id) LEFT JOIN qual USING (vendor_id)
