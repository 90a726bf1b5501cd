-- Per vendor: delivered orders and mean, median and 90th percentile delivery minutes.
WITH d AS (
    SELECT vendor_id, (epoch_us(delivered_time) - epoch_us(created_at)) / 60e6 AS minutes
    FROM delivery_orders
    WHERE vendor_id IS NOT NULL AND delivered_time IS NOT NULL AND created_at IS NOT NULL
      AND delivered_time >= created_at
)
SELECT vendor_id, count(*) AS delivered_orders, avg(minutes) AS mean_minutes,
       quantile_cont(minutes, 0.5) AS median_minutes, quantile_cont(minutes, 0.9) AS p90_minutes
FROM d GROUP BY vendor_id
