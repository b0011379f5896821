-- uses: load_dim_customer, load_fact_delivery
WITH favourite AS (
    SELECT customer_id, customer_version AS effective_date, payment_method AS preferred_payment
    FROM load_fact_delivery
    GROUP BY customer_id, customer_version, payment_method
    QUALIFY row_number() OVER (PARTITION BY customer_id, customer_version
                               ORDER BY count(*) DESC, payment_method NULLS FIRST) = 1
)
SELECT customer_key, c.customer_id, customer_name, province, country, customer_type, loyalty_level,
       count(delivery_id) AS total_deliveries,
       count(*) FILTER (delivery_status = 'Delivered') AS completed_deliveries,
       count(*) FILTER (delivery_status = 'Failed') AS failed_deliveries,
       count(*) FILTER (returned_flag) AS returned_deliveries,
       count(*) FILTER (on_time_flag) AS on_time_deliveries,
       count(*) FILTER (damaged_flag) AS damaged_deliveries,
       coalesce(sum(total_delivery_cost), 0)::DECIMAL(18, 2) AS total_spent,
       (round(100::HUGEINT * sum(total_delivery_cost) / count(total_delivery_cost))::BIGINT * 0.01)::DECIMAL(18, 2)
           AS avg_order_value,
       max(total_delivery_cost)::DECIMAL(18, 2) AS max_order_value,
       min(total_delivery_cost)::DECIMAL(18, 2) AS min_order_value,
       min(delivery_time)::DATE AS first_order_date,
       max(delivery_time)::DATE AS last_order_date,
       (DATE '2025-06-30' - last_order_date)::INTEGER AS days_since_last_order,
       round(((last_order_date - first_order_date) / nullif(total_deliveries - 1, 0))::DECIMAL(38, 10), 2)::DECIMAL(10, 2)
           AS avg_days_between_orders,
       preferred_payment, is_active
FROM load_dim_customer c
LEFT JOIN favourite USING (customer_id, effective_date)
LEFT JOIN load_fact_delivery f ON f.customer_id = c.customer_id AND customer_version = c.effective_date
WHERE is_current
GROUP BY customer_key, c.customer_id, customer_name, province, country, customer_type, loyalty_level,
         preferred_payment, is_active
