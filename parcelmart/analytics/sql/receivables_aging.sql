-- uses: latest_deliveries, latest_customers
SELECT customer_id, customer_name, count(*) AS unpaid_deliveries, sum(amount)::DECIMAL(18, 2) AS unpaid_amount,
       sum(if(age <= 30, amount, 0))::DECIMAL(18, 2) AS age_to_30,
       sum(if(age > 30 AND age <= 60, amount, 0))::DECIMAL(18, 2) AS age_31_to_60,
       sum(if(age > 60 AND age <= 90, amount, 0))::DECIMAL(18, 2) AS age_61_to_90,
       sum(if(age > 90, amount, 0))::DECIMAL(18, 2) AS age_over_90,
       max(age)::INTEGER AS oldest_age
FROM (
    SELECT customer_id, total_delivery_cost AS amount, DATE '2025-06-30' - delivery_time::DATE AS age
    FROM latest_deliveries
    WHERE payment_status IN ('Pending', 'Overdue') AND customer_id IS NOT NULL AND amount IS NOT NULL AND age IS NOT NULL
) LEFT JOIN latest_customers USING (customer_id)
GROUP BY ALL
