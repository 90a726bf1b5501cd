-- Orders and revenue by category, month and payment mode with all subtotals.
WITH o AS (SELECT vendor_category_en AS category, date_trunc('month', o.created_at AT TIME ZONE 'UTC')::DATE AS month, payment_mode, grand_total
           FROM delivery_orders o LEFT JOIN merchants ON id = vendor_id)
SELECT category, month, payment_mode, grouping(category) = 1 AS all_categories, grouping(month) = 1 AS all_months,
       grouping(payment_mode) = 1 AS all_payment_modes, count(*) AS orders, coalesce(sum(grand_total), 0) AS revenue
FROM o GROUP BY CUBE (category, month, payment_mode) HAVING count(*) > 0
