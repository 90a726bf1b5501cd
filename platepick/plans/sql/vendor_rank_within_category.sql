-- Position of every listed vendor by revenue within its category id, and its revenue share.
WITH rev AS (
    SELECT vendor_id, sum(grand_total) AS r FROM delivery_orders WHERE vendor_id IS NOT NULL
    GROUP BY vendor_id
), base AS (
    SELECT m.id, m.vendor_category_id, coalesce(rev.r, 0.0) AS revenue
    FROM merchants m LEFT JOIN rev ON rev.vendor_id = m.id
)
SELECT id AS vendor_id, vendor_category_id, revenue,
       (row_number() OVER (PARTITION BY vendor_category_id ORDER BY round(revenue, 6) DESC, id))::INTEGER
           AS position,
       CASE WHEN sum(revenue) OVER (PARTITION BY vendor_category_id) = 0 THEN NULL
            ELSE revenue / sum(revenue) OVER (PARTITION BY vendor_category_id) END AS revenue_share
FROM base
