-- The most orders of each vendor under way at once: counted at every moment an order is placed.
WITH d AS (SELECT DISTINCT * FROM delivery_orders),
u AS (SELECT vendor_id, created_at, delivered_time FROM d WHERE delivered_time > created_at),
n AS (SELECT a.vendor_id, a.created_at AS moment, count(*) AS n
      FROM (SELECT DISTINCT vendor_id, created_at FROM u) a
      JOIN u b ON a.vendor_id = b.vendor_id AND b.created_at <= a.created_at AND b.delivered_time > a.created_at GROUP BY ALL)
SELECT v.vendor_id, coalesce(max(n), 0) AS peak_orders, arg_max(moment, row(n, -epoch_us(moment))) AS peak_start
FROM (SELECT DISTINCT vendor_id FROM d) v LEFT JOIN n ON n.vendor_id = v.vendor_id GROUP BY v.vendor_id
