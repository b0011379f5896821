-- uses: latest_deliveries
WITH orders AS (
    SELECT *, date_trunc('month', min(delivery_time) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM latest_deliveries
    WHERE customer_id IS NOT NULL AND delivery_time IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, delivery_time::DATE)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       count(*) AS deliveries, coalesce(sum(total_delivery_cost), 0)::DECIMAL(18, 2) AS revenue
FROM orders
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
