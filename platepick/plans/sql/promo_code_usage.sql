-- Per promo code after stripping surrounding white space and upper-casing: orders,
-- raw spellings, orders with a discount percentage, mean discount and revenue.
WITH rows AS (
    SELECT upper(regexp_replace(promo_code,
               '^[\s\x{0b}\pZ\x{1c}-\x{1f}\x{85}]+|[\s\x{0b}\pZ\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS code,
           promo_code, promo_code_discount_percentage, grand_total
    FROM delivery_orders
)
SELECT code, count(*) AS orders, count(DISTINCT promo_code) AS spellings,
       count(promo_code_discount_percentage) AS discounted_orders,
       avg(promo_code_discount_percentage) AS avg_discount_pct,
       coalesce(sum(grand_total), 0.0) AS revenue
FROM rows WHERE code IS NOT NULL AND code <> '' GROUP BY code
