-- Popularity score and average-rank percentile ranks of revenue and orders per vendor.
WITH v AS (
    SELECT vendor_id, count(order_id) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers,
           coalesce(sum(grand_total), 0.0) AS total_revenue,
           count(*) FILTER (WHERE is_favorite = 'Yes') AS total_favorites
    FROM delivery_orders WHERE vendor_id IS NOT NULL GROUP BY vendor_id
)
SELECT vendor_id,
       0.4::DOUBLE * total_orders + 0.3::DOUBLE * unique_customers + 0.3::DOUBLE * total_favorites
           AS popularity_score,
       (rank() OVER (ORDER BY round(total_revenue, 6)) - 1
        + (count(*) OVER (PARTITION BY round(total_revenue, 6)) + 1) / 2.0) / count(*) OVER ()
           AS revenue_rank,
       (rank() OVER (ORDER BY total_orders) - 1
        + (count(*) OVER (PARTITION BY total_orders) + 1) / 2.0) / count(*) OVER () AS order_rank
FROM v
