, closed AS (
    SELECT _id, user_id, CAST(date_trunc('month', date) AS DATE) AS month, coalesce(cost, 0) AS cost
    FROM lo WHERE final_status = 'CLOSED' AND user_id IS NOT NULL AND date IS NOT NULL
), firsts AS (
    SELECT user_id, min(month) AS cohort_month FROM closed GROUP BY 1
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT user_id) AS active_customers, count(*) AS orders, CAST(sum(cost) AS DECIMAL(18,2)) AS sales_sum
FROM closed JOIN firsts USING (user_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2
