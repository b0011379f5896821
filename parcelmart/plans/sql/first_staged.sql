-- The first run day that stages each business id.
-- uses: stage_customers, stage_drivers, stage_vehicles, stage_routes, stage_packages, stage_warehouses
SELECT 'customer' AS dimension, customer_id AS id, min(extract_date) AS first_day FROM stage_customers GROUP BY ALL
UNION ALL SELECT 'driver', driver_id, min(extract_date) FROM stage_drivers GROUP BY ALL
UNION ALL SELECT 'vehicle', vehicle_id, min(extract_date) FROM stage_vehicles GROUP BY ALL
UNION ALL SELECT 'route', route_id, min(extract_date) FROM stage_routes GROUP BY ALL
UNION ALL SELECT 'package', package_id, min(extract_date) FROM stage_packages GROUP BY ALL
UNION ALL SELECT 'warehouse', warehouse_id, min(extract_date) FROM stage_warehouses GROUP BY ALL
