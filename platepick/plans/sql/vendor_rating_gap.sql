-- Listed rating against the mean rating given in orders, for vendors with both.
WITH r AS (
    SELECT vendor_id, avg(vendor_rating) AS order_rating, count(vendor_rating) AS ratings
    FROM delivery_orders WHERE vendor_id IS NOT NULL GROUP BY vendor_id HAVING count(vendor_rating) > 0
)
SELECT m.id AS vendor_id, m.vendor_rating AS listed_rating, r.order_rating, r.ratings,
       m.vendor_rating - r.order_rating AS gap
FROM merchants m JOIN r ON r.vendor_id = m.id WHERE m.vendor_rating IS NOT NULL
