-- Distinct customer ids present in both customer tables, and their share of test rows.
WITH shared AS (
    SELECT count(*) AS n FROM (SELECT DISTINCT customer_id FROM train_customers
                               WHERE customer_id IS NOT NULL
                               INTERSECT SELECT DISTINCT customer_id FROM test_customers)
)
SELECT (SELECT count(*) FROM train_customers) AS train_rows,
       (SELECT count(*) FROM test_customers) AS test_rows, n AS shared_customers,
       CASE WHEN (SELECT count(*) FROM test_customers) = 0 THEN NULL
            ELSE round_even(100.0 * n / (SELECT count(*) FROM test_customers), 2) END AS shared_pct
FROM shared
