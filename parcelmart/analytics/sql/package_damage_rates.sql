-- uses: load_fact_delivery, load_dim_package, load_dim_route
SELECT (3 - grouping(package_type) - grouping(fragile) - grouping(road_type))::INTEGER AS level,
       package_type, fragile, road_type, count(*) AS deliveries,
       count(*) FILTER (damaged_flag) AS damaged, count(*) FILTER (returned_flag) AS returned,
       damaged / deliveries AS damage_rate, returned / deliveries AS return_rate,
       coalesce(sum(insurance_value) FILTER (damaged_flag), 0)::DECIMAL(18, 2) AS damaged_insured_value
FROM load_fact_delivery f
JOIN load_dim_package p ON p.package_id = f.package_id AND p.effective_date = package_version
JOIN load_dim_route r ON r.route_id = f.route_id AND r.effective_date = route_version
GROUP BY ROLLUP (package_type, fragile, road_type)
HAVING count(*) > 0
