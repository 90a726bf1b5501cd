-- Restaurant, delivery-charge and verified flags, imputed rating and open flag per vendor.
WITH med AS (SELECT quantile_cont(vendor_rating, 0.5) AS m FROM merchants)
SELECT id,
       CASE WHEN vendor_category_en = 'Restaurants' THEN 1 ELSE 0 END::INTEGER AS is_restaurant,
       CASE WHEN delivery_charge > 0 THEN 1 ELSE 0 END::INTEGER AS has_delivery_charge,
       coalesce(verified, 0)::BIGINT AS is_verified_vendor,
       coalesce(vendor_rating, m) AS vendor_rating_clean,
       coalesce(is_open, 0)::BIGINT AS is_open
FROM merchants, med
