-- Thirty equal-width bins of order rows per customer; the last bin holds the largest count.
WITH x AS (
    SELECT count(*)::DOUBLE AS v FROM delivery_orders WHERE customer_id IS NOT NULL
    GROUP BY customer_id
),
r AS (
    SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM x
), guess AS (
    SELECT v, least(29, greatest(0, floor((v - lo) * (30.0 / (hi - lo)))))::BIGINT AS g
    FROM x, r
), down AS (
    -- Correct the float guess against the bin edges lo + b * (hi - lo) / 30, as NumPy does.
    SELECT v, CASE WHEN g > 0 AND v < lo + g * ((hi - lo) / 30.0) THEN g - 1 ELSE g END AS g
    FROM guess, r
), binned AS (
    SELECT CASE WHEN g < 29 AND v >= lo + (g + 1) * ((hi - lo) / 30.0) THEN g + 1 ELSE g END AS bin
    FROM down, r
)
SELECT b.bin::INTEGER AS bin, lo + b.bin * ((hi - lo) / 30.0) AS lower,
       CASE WHEN b.bin = 29 THEN hi ELSE lo + (b.bin + 1) * ((hi - lo) / 30.0) END AS upper,
       (SELECT count(*) FROM binned WHERE binned.bin = b.bin) AS customers
FROM range(0, 30) AS b(bin), r
