-- uses: mart_resource_performance, resource_facts
SELECT resource_type, resource_identifier, total_deliveries, on_time_percentage,
       rank() OVER (PARTITION BY resource_type ORDER BY total_deliveries DESC, on_time_percentage DESC)::INTEGER
           AS performance_rank,
       round((sum(delivery_duration_min) / 60)::DECIMAL(38, 10), 2)::DECIMAL(15, 2) AS total_working_hours
FROM mart_resource_performance JOIN resource_facts USING (resource_type, resource_identifier)
GROUP BY resource_type, resource_identifier, total_deliveries, on_time_percentage
