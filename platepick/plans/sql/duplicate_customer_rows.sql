-- Customer ids held by two or more rows, with row and distinct-version counts.
WITH v AS (
    SELECT 'train' AS dataset, customer_id, count(*) AS n FROM train_customers
    GROUP BY customer_id, gender, dob, status, verified, language, created_at, updated_at
    UNION ALL
    SELECT 'test', customer_id, count(*) FROM test_customers
    GROUP BY customer_id, gender, dob, status, verified, language, created_at, updated_at
)
SELECT dataset, customer_id, sum(n)::BIGINT AS rows, count(*) AS versions, count(*) > 1 AS conflicting
FROM v GROUP BY dataset, customer_id HAVING sum(n) >= 2
