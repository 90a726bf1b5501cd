-- The most ordered vendor that delivers to each test location, by comparing every location with every vendor.
WITH n AS (SELECT vendor_id, count(order_id) AS n FROM delivery_orders WHERE vendor_id IS NOT NULL GROUP BY vendor_id),
winner AS (SELECT vendor_id FROM n ORDER BY n DESC, vendor_id LIMIT 1),
places AS (SELECT DISTINCT latitude, longitude FROM test_locations WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
shops AS (SELECT id, latitude, longitude, serving_distance, coalesce(n, 0) AS n FROM merchants LEFT JOIN n ON vendor_id = id
          WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(serving_distance)),
far AS (SELECT p.latitude, p.longitude, s.id, s.n, s.serving_distance,
               2 * 6371 * asin(sqrt(least(1, pow(sin(radians(p.latitude - s.latitude) / 2), 2)
                   + cos(radians(p.latitude)) * cos(radians(s.latitude)) * pow(sin(radians(p.longitude - s.longitude) / 2), 2)))) AS km
        FROM places p, shops s),
best AS (SELECT latitude, longitude, id, km FROM far WHERE km <= serving_distance
         QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY n DESC, id) = 1)
SELECT t.customer_id, t.location_number, coalesce(b.id, w.vendor_id) AS vendor_id, b.km AS distance_km, 0::INTEGER AS target
FROM test_locations t LEFT JOIN winner w ON true LEFT JOIN best b ON b.latitude = t.latitude AND b.longitude = t.longitude
