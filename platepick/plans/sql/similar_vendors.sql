-- The ten vendors that share the most of their customers with each vendor.
WITH p AS (SELECT DISTINCT customer_id, vendor_id FROM delivery_orders WHERE customer_id IS NOT NULL AND vendor_id IS NOT NULL),
n AS (SELECT vendor_id, count(*) AS n FROM p GROUP BY vendor_id),
c AS (SELECT a.vendor_id, b.vendor_id AS other, count(*) AS common
      FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.vendor_id <> b.vendor_id GROUP BY ALL),
s AS (SELECT c.vendor_id, other, common, common / (x.n + y.n - common) AS similarity
      FROM c JOIN n x ON x.vendor_id = c.vendor_id JOIN n y ON y.vendor_id = other)
SELECT vendor_id, row_number() OVER (PARTITION BY vendor_id ORDER BY similarity DESC, other)::INTEGER AS rank,
       other AS similar_vendor_id, common AS common_customers, similarity
FROM s QUALIFY rank <= 10
