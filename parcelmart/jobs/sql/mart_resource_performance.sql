-- uses: resource_facts
SELECT resource_type, resource_key, resource_identifier, resource_name, category, status, base_location,
       count(delivery_id) AS total_deliveries,
       count(*) FILTER (delivery_status = 'Delivered') AS completed_deliveries,
       count(*) FILTER (delivery_status = 'Failed') AS failed_deliveries,
       count(*) FILTER (on_time_flag) AS on_time_deliveries,
       round((100 * on_time_deliveries / nullif(total_deliveries, 0))::DECIMAL(38, 10), 2)::DOUBLE AS on_time_percentage,
       round((100 * completed_deliveries / nullif(total_deliveries, 0))::DECIMAL(38, 10), 2)::DOUBLE AS completion_rate,
       coalesce(sum(distance_km), 0)::DECIMAL(15, 2) AS total_distance_km,
       coalesce(sum(fuel_used_liters), 0)::DECIMAL(15, 2) AS total_fuel_used_liters,
       round((total_distance_km / nullif(greatest(total_fuel_used_liters, 0), 0))::DECIMAL(38, 10), 2)::DECIMAL(15, 2)
           AS avg_fuel_efficiency,
       coalesce(sum(total_delivery_cost), 0)::DECIMAL(18, 2) AS total_revenue,
       coalesce(sum(fuel_cost + toll_cost + insurance_cost), 0)::DECIMAL(18, 2) AS total_cost,
       (total_revenue - total_cost)::DECIMAL(18, 2) AS profit_contribution,
       avg_rating,
       count(*) FILTER (damaged_flag) AS damaged_deliveries,
       CASE WHEN total_deliveries = 0 THEN 'No Activity' WHEN total_deliveries < 50 THEN 'Low Performer'
            WHEN total_deliveries < 100 THEN 'Medium Performer' ELSE 'High Performer' END AS performance_tier
FROM resource_facts
GROUP BY resource_type, resource_key, resource_identifier, resource_name, category, status, base_location, avg_rating
