-- The newest version of each customer, and how many different versions there are.
WITH rows AS (SELECT DISTINCT * FROM (
    SELECT 'train' AS dataset, customer_id, gender, dob, status, verified, language, created_at, updated_at FROM train_customers
    UNION ALL SELECT 'test', customer_id, gender, dob, status, verified, language, created_at, updated_at FROM test_customers)),
timed AS (SELECT *, CASE WHEN regexp_full_match(updated_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(updated_at AS TIMESTAMP) END AS t FROM rows)
SELECT dataset, customer_id, gender, dob, status, verified, language, created_at, updated_at,
       count(*) OVER (PARTITION BY dataset, customer_id) AS versions
FROM timed
QUALIFY row_number() OVER (PARTITION BY dataset, customer_id ORDER BY t DESC NULLS LAST, gender DESC NULLS LAST, dob DESC NULLS LAST,
    status DESC NULLS LAST, verified DESC NULLS LAST, language DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST) = 1
