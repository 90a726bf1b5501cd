-- Stacked locations inside the exact 1st-99th percentile box, missing types labelled.
WITH stacked AS (
    SELECT 'train' AS dataset, customer_id, location_number, location_type, latitude, longitude
    FROM train_locations
    UNION ALL
    SELECT 'test' AS dataset, customer_id, location_number, location_type, latitude, longitude
    FROM test_locations
), bounds AS (
    SELECT quantile_cont(latitude, 0.01) AS lat_low, quantile_cont(latitude, 0.99) AS lat_high,
           quantile_cont(longitude, 0.01) AS lon_low, quantile_cont(longitude, 0.99) AS lon_high
    FROM stacked
)
SELECT dataset, customer_id, location_number, coalesce(location_type, 'Unknown') AS location_type_clean,
       latitude, longitude
FROM stacked, bounds
WHERE latitude BETWEEN lat_low AND lat_high AND longitude BETWEEN lon_low AND lon_high
