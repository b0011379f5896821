-- Staged deliveries with the effective date of each version that was current on their run day.
-- uses: stage_deliveries
-- uses: load_dim_customer, load_dim_driver, load_dim_vehicle, load_dim_route, load_dim_package, load_dim_warehouse
SELECT d.*,
       customer.effective_date AS customer_version,
       driver.effective_date AS driver_version,
       vehicle.effective_date AS vehicle_version,
       route.effective_date AS route_version,
       package.effective_date AS package_version,
       warehouse.effective_date AS warehouse_version,
       list_filter([CASE WHEN delivery_time IS NULL THEN 'date' END,
                    CASE WHEN customer_version IS NULL THEN 'customer' END,
                    CASE WHEN driver_version IS NULL THEN 'driver' END,
                    CASE WHEN vehicle_version IS NULL THEN 'vehicle' END,
                    CASE WHEN route_version IS NULL THEN 'route' END,
                    CASE WHEN package_version IS NULL THEN 'package' END,
                    CASE WHEN warehouse_version IS NULL THEN 'warehouse' END],
                   lambda word: word IS NOT NULL) AS missing
FROM stage_deliveries d
ASOF LEFT JOIN load_dim_customer customer ON d.customer_id = customer.customer_id AND extract_date >= customer.effective_date
ASOF LEFT JOIN load_dim_driver driver ON d.driver_id = driver.driver_id AND extract_date >= driver.effective_date
ASOF LEFT JOIN load_dim_vehicle vehicle ON d.vehicle_id = vehicle.vehicle_id AND extract_date >= vehicle.effective_date
ASOF LEFT JOIN load_dim_route route ON d.route_id = route.route_id AND extract_date >= route.effective_date
ASOF LEFT JOIN load_dim_package package ON d.package_id = package.package_id AND extract_date >= package.effective_date
ASOF LEFT JOIN load_dim_warehouse warehouse ON d.warehouse_id = warehouse.warehouse_id AND extract_date >= warehouse.effective_date
