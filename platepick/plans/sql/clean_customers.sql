-- Train and test customers cleaned together: gender, ages, flags and account age.
WITH stacked AS (
    SELECT 'train' AS dataset, customer_id, gender, dob, status, verified, created_at
    FROM train_customers
    UNION ALL
    SELECT 'test' AS dataset, customer_id, gender, dob, status, verified, created_at
    FROM test_customers
), base AS (
    SELECT dataset, customer_id,
           CASE WHEN gender = 'Male' THEN 'Male' WHEN gender = 'male' THEN 'Male'
                WHEN gender = 'Female' THEN 'Female' ELSE 'Unknown' END AS gender_clean,
           2025.0::DOUBLE - dob AS age,
           coalesce(verified, 0)::BIGINT AS is_verified,
           coalesce(status, 1)::BIGINT AS is_active,
           CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN floor((epoch(TIMESTAMP '2024-10-15 00:00:00')
                            - epoch(try_strptime(created_at, '%Y-%m-%d %H:%M:%S'))) / 86400.0)
           END AS days
    FROM stacked
), clipped AS (
    SELECT *, CASE WHEN age < 13 THEN 13.0 WHEN age > 100 THEN 100.0 ELSE age END AS age_clipped
    FROM base
), med AS (
    SELECT quantile_cont(age_clipped, 0.5) AS age_med, quantile_cont(days, 0.5) AS days_med
    FROM clipped
), filled AS (
    SELECT dataset, customer_id, gender_clean, age, coalesce(age_clipped, age_med) AS age_clean,
           is_verified, is_active, coalesce(days, days_med) AS days_filled
    FROM clipped, med
), clean AS (
    SELECT dataset, customer_id, gender_clean, age, age_clean,
           CASE WHEN age_clean > 0 AND age_clean <= 25 THEN 'Young'
                WHEN age_clean > 25 AND age_clean <= 35 THEN 'Adult'
                WHEN age_clean > 35 AND age_clean <= 45 THEN 'Middle'
                WHEN age_clean > 45 AND age_clean <= 55 THEN 'Senior'
                WHEN age_clean > 55 AND age_clean <= 100 THEN 'Elder' END AS age_group,
           is_verified, is_active,
           (CASE WHEN days_filled < 0 THEN 0.0 WHEN days_filled > 3650 THEN 3650.0
                 ELSE days_filled END)::DOUBLE AS account_age_days
    FROM filled
)
SELECT * FROM clean
