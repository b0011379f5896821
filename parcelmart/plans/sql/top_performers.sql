-- uses: mart_resource_performance
SELECT row_number() OVER (ORDER BY total_deliveries DESC, on_time_percentage DESC NULLS LAST,
                                   resource_type, resource_identifier)::INTEGER AS position,
       resource_type, resource_identifier, resource_name, total_deliveries, on_time_percentage,
       total_revenue, avg_rating, performance_tier
FROM mart_resource_performance
WHERE status IN ('Active', 'Available')
QUALIFY position <= 20
