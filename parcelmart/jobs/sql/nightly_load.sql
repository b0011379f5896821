-- The state after a night is the facts loaded and the versions valid by then.
-- uses: run_days, load_fact_delivery, load_dim_customer, load_dim_driver, load_dim_vehicle
WITH daily AS (
    SELECT run_date AS night, delivery_time::DATE AS day, count(*) AS deliveries, sum(total_delivery_cost) AS revenue,
           round((100 * count(*) FILTER (on_time_flag) / count(*))::DECIMAL(38, 10), 2)::DOUBLE AS punctuality
    FROM run_days JOIN load_fact_delivery ON load_date <= run_date
    GROUP BY ALL
), last_orders AS (
    SELECT run_date AS night, customer_key, max(delivery_time)::DATE AS last_order
    FROM load_fact_delivery f
    JOIN load_dim_customer c ON c.customer_id = f.customer_id AND effective_date = customer_version
    JOIN run_days ON load_date <= run_date AND run_date < expiry_date
    GROUP BY ALL
)
SELECT run_date AS report_date,
       coalesce(sum(deliveries), 0)::BIGINT AS fact_rows,
       sum(revenue)::DECIMAL(18, 2) AS fact_revenue,
       max(deliveries) FILTER (day = run_date) AS today_deliveries,
       (max(revenue) FILTER (day = run_date))::DECIMAL(18, 2) AS today_revenue,
       avg(punctuality) FILTER (day >= run_date - 30) AS monthly_on_time_rate,
       (SELECT count(*) FROM load_dim_driver
        WHERE status = 'Active' AND effective_date <= run_date AND run_date < expiry_date) AS active_drivers,
       (SELECT count(*) FROM load_dim_vehicle
        WHERE status = 'Available' AND effective_date <= run_date AND run_date < expiry_date) AS available_vehicles,
       (SELECT count(*) FROM load_dim_customer
        WHERE is_active AND effective_date <= run_date AND run_date < expiry_date) AS active_customers,
       (SELECT count(*) FROM last_orders WHERE last_orders.night = run_date AND run_date - last_order > 90) AS inactive_customers
FROM run_days LEFT JOIN daily ON night = run_date
GROUP BY run_date
