-- uses: latest_deliveries
SELECT delivery_time::DATE AS date_value, count(*) AS total_deliveries,
       count(*) FILTER (delivery_status = 'Delivered') AS completed_deliveries,
       count(*) FILTER (delivery_status = 'Failed') AS failed_deliveries,
       count(*) FILTER (delivery_status IN ('Pending', 'In Transit')) AS open_deliveries,
       count(*) FILTER (on_time_flag) AS on_time_deliveries,
       coalesce(sum(total_delivery_cost), 0)::DECIMAL(18, 2) AS total_revenue
FROM latest_deliveries
WHERE delivery_time IS NOT NULL
GROUP BY ALL
