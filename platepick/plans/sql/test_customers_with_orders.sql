-- Distinct test customers present in the orders, with their rows and spend.
WITH per_customer AS (
    SELECT customer_id, count(*) AS order_rows, coalesce(sum(grand_total), 0.0) AS spent
    FROM delivery_orders GROUP BY customer_id
)
SELECT t.customer_id, p.order_rows, p.spent,
       t.customer_id IN (SELECT customer_id FROM train_customers WHERE customer_id IS NOT NULL)
           AS also_train
FROM (SELECT DISTINCT customer_id FROM test_customers WHERE customer_id IS NOT NULL) t
JOIN per_customer p USING (customer_id)
