-- Each vendor of the interaction table at its popularity rank, order count 1 and spend 10.
WITH per_vendor AS (
    SELECT vendor_id, sum(order_count) AS oc FROM (
        SELECT customer_id, vendor_id, count(order_id) AS order_count FROM delivery_orders
        WHERE customer_id IS NOT NULL AND vendor_id IS NOT NULL GROUP BY customer_id, vendor_id)
    GROUP BY vendor_id
)
SELECT vendor_id, (rank() OVER (ORDER BY oc) - 1
        + (count(*) OVER (PARTITION BY oc) + 1) / 2.0) / count(*) OVER () AS popularity_rank,
       1.0::DOUBLE AS order_count, 10.0::DOUBLE AS total_spent
FROM per_vendor
