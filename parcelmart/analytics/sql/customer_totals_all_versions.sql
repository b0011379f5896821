-- uses: load_dim_customer, load_fact_delivery
SELECT c.customer_id, count(DISTINCT effective_date)::INTEGER AS versions,
       any_value(loyalty_level) FILTER (is_current) AS loyalty_level,
       count(delivery_id) AS total_deliveries,
       coalesce(sum(total_delivery_cost), 0)::DECIMAL(18, 2) AS total_spent,
       min(delivery_time)::DATE AS first_order_date, max(delivery_time)::DATE AS last_order_date,
       count(delivery_id) FILTER (NOT is_current) AS expired_deliveries,
       coalesce(sum(total_delivery_cost) FILTER (NOT is_current), 0)::DECIMAL(18, 2) AS expired_spent
FROM load_dim_customer c
LEFT JOIN load_fact_delivery f ON f.customer_id = c.customer_id AND customer_version = effective_date
GROUP BY c.customer_id
