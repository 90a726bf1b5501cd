-- Locations per customer for each split.
WITH sizes AS (
    SELECT 'train' AS dataset, customer_id, count(*) AS n FROM train_locations
    WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL
    SELECT 'test', customer_id, count(*) FROM test_locations
    WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT dataset, count(*) AS customers, avg(n) AS mean_locations,
       quantile_cont(n, 0.5) AS median_locations, max(n) AS max_locations
FROM sizes GROUP BY dataset
