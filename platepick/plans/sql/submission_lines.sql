-- Header line, then one line per test location request, ordered by customer and location.
WITH counts AS (
    SELECT vendor_id, count(order_id) AS n FROM delivery_orders
    WHERE vendor_id IS NOT NULL GROUP BY vendor_id
), winner AS (SELECT vendor_id FROM counts ORDER BY n DESC, vendor_id LIMIT 1),
lines AS (
    SELECT t.customer_id, t.location_number,
           t.customer_id || ' X ' || t.location_number::VARCHAR || ' X ' || w.vendor_id::VARCHAR
           || ' 0' AS line
    FROM test_locations t, winner w
)
SELECT 0::BIGINT AS line_no, 'CID X LOC_NUM X VENDOR target' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY customer_id, location_number)::BIGINT AS line_no, line FROM lines
