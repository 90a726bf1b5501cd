-- Share of each vendor's customers (pairs) with two or more counted orders.
WITH pairs AS (
    SELECT customer_id, vendor_id, count(order_id) AS order_count
    FROM delivery_orders
    WHERE customer_id IS NOT NULL AND vendor_id IS NOT NULL
    GROUP BY customer_id, vendor_id
)
SELECT vendor_id, count(*) AS customers,
       count(*) FILTER (WHERE order_count >= 2) AS repeat_customers,
       (count(*) FILTER (WHERE order_count >= 2))::DOUBLE / count(*) AS repeat_rate
FROM pairs GROUP BY vendor_id
