-- Raw location type frequencies per split, as a share of non-NULL rows.
WITH both_ AS (
    SELECT 'train' AS dataset, location_type FROM train_locations
    UNION ALL SELECT 'test', location_type FROM test_locations
)
SELECT dataset, location_type, count(*) AS n,
       round_even(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY dataset), 2) AS pct
FROM both_ WHERE location_type IS NOT NULL GROUP BY dataset, location_type
