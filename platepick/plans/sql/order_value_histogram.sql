-- Fifty equal-width bins of order value up to its exact 99th percentile.
WITH cut AS (SELECT quantile_cont(grand_total, 0.99) AS c FROM delivery_orders),
x AS (SELECT grand_total AS v FROM delivery_orders, cut WHERE grand_total <= c),
r AS (
    SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM x
), guess AS (
    SELECT v, least(49, greatest(0, floor((v - lo) * (50.0 / (hi - lo)))))::BIGINT AS g
    FROM x, r
), down AS (
    -- Correct the float guess against the bin edges lo + b * (hi - lo) / 50, as NumPy does.
    SELECT v, CASE WHEN g > 0 AND v < lo + g * ((hi - lo) / 50.0) THEN g - 1 ELSE g END AS g
    FROM guess, r
), binned AS (
    SELECT CASE WHEN g < 49 AND v >= lo + (g + 1) * ((hi - lo) / 50.0) THEN g + 1 ELSE g END AS bin
    FROM down, r
)
SELECT b.bin::INTEGER AS bin, lo + b.bin * ((hi - lo) / 50.0) AS lower,
       CASE WHEN b.bin = 49 THEN hi ELSE lo + (b.bin + 1) * ((hi - lo) / 50.0) END AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = b.bin) AS orders
FROM range(0, 50) AS b(bin), r
