-- Percentage split of each raw flag value among rows carrying a value.
SELECT 'is_favorite' AS flag, is_favorite AS value, count(*) AS n,
       round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM delivery_orders WHERE is_favorite IS NOT NULL GROUP BY is_favorite
UNION ALL
SELECT 'is_rated', is_rated, count(*), round_even(100.0 * count(*) / sum(count(*)) OVER (), 2)
FROM delivery_orders WHERE is_rated IS NOT NULL GROUP BY is_rated
