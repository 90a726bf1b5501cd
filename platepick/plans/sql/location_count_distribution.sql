-- How many training customers have each number of location rows.
SELECT n AS locations, count(*) AS customers FROM (
    SELECT customer_id, count(*) AS n FROM train_locations WHERE customer_id IS NOT NULL
    GROUP BY customer_id) GROUP BY n
