-- Each order row with the newest customer version not later than the order.
WITH v AS (SELECT *, CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                          THEN try_cast(updated_at || '+00' AS TIMESTAMPTZ) END AS profile_time
           FROM (SELECT customer_id, gender, dob, status, verified, language, updated_at FROM train_customers
                 UNION ALL SELECT customer_id, gender, dob, status, verified, language, updated_at FROM test_customers)),
one AS (SELECT * FROM v WHERE profile_time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id, profile_time ORDER BY gender DESC NULLS LAST, dob DESC NULLS LAST,
            status DESC NULLS LAST, verified DESC NULLS LAST, language DESC NULLS LAST) = 1)
SELECT o.order_id, o.customer_id, o.vendor_id, o.created_at, p.profile_time, p.gender, p.dob, p.status, p.verified, p.language
FROM delivery_orders o ASOF LEFT JOIN one p ON o.customer_id = p.customer_id AND o.created_at >= p.profile_time
