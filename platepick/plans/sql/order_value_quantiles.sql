-- Exact, linearly interpolated order value quantiles.
WITH v AS (SELECT grand_total FROM delivery_orders WHERE grand_total IS NOT NULL)
SELECT 0.01::DOUBLE AS q, quantile_cont(grand_total, 0.01) AS value FROM v
UNION ALL SELECT 0.25, quantile_cont(grand_total, 0.25) FROM v
UNION ALL SELECT 0.5, quantile_cont(grand_total, 0.5) FROM v
UNION ALL SELECT 0.75, quantile_cont(grand_total, 0.75) FROM v
UNION ALL SELECT 0.99, quantile_cont(grand_total, 0.99) FROM v
