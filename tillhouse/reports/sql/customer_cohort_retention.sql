WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', min(order_date)) AS cohort
        FROM silver
        WHERE customer_id IS NOT NULL
        GROUP BY customer_id
    )
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, order_date)::INTEGER AS month_offset,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT customer_id) / cohort_size AS retention, round(sum(sales), 2)::DOUBLE AS revenue
FROM silver JOIN cohorts USING (customer_id)
GROUP BY cohort_month, month_offset, cohort_size
