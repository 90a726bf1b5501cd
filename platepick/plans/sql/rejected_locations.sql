-- The stacked location rows that cleaning drops, with the reason.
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
SELECT dataset, customer_id, location_number, location_type, latitude, longitude,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'null_coordinate'
            ELSE 'outside_bounds' END AS reason
FROM stacked, bounds
WHERE latitude IS NULL OR longitude IS NULL
   OR NOT (latitude BETWEEN lat_low AND lat_high AND longitude BETWEEN lon_low AND lon_high)
