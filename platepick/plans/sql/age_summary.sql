-- Unclipped age (2025 - birth year) of training customers with a birth year.
SELECT count(*) AS customers_with_age, avg(2025.0 - dob) AS mean_age,
       quantile_cont(2025.0 - dob, 0.5) AS median_age, min(2025.0 - dob) AS min_age,
       max(2025.0 - dob) AS max_age
FROM train_customers WHERE dob IS NOT NULL
