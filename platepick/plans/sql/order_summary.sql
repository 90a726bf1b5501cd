-- Headline order figures.
WITH per_customer AS (
    SELECT customer_id, count(*) AS n FROM delivery_orders WHERE customer_id IS NOT NULL
    GROUP BY customer_id
), pc AS (
    SELECT avg(n) AS m, quantile_cont(n, 0.5) AS med, max(n) AS x FROM per_customer
)
SELECT count(*) AS order_rows, count(DISTINCT customer_id) AS customers,
       count(DISTINCT vendor_id) AS vendors, pc.m AS mean_orders_per_customer,
       pc.med AS median_orders_per_customer, pc.x AS max_orders_per_customer,
       avg(grand_total) AS mean_order_value, quantile_cont(grand_total, 0.5) AS median_order_value,
       max(grand_total) AS max_order_value
FROM delivery_orders, pc GROUP BY pc.m, pc.med, pc.x
