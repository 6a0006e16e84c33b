WITH cohorts AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM customers WHERE signup_date IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       coalesce(sum(gross_amount), 0) AS revenue
FROM ({valid_sales}) JOIN cohorts USING (customer_id) WHERE transaction_date >= cohort_month
GROUP BY cohort_month, months_since, cohort_size
