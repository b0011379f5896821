-- Every row of the eight warehouse tables, with the days on which it was added and closed.
-- uses: load_fact_delivery, load_dim_date
SELECT 'fact_delivery' AS table_name, delivery_id AS id, load_date AS added_on, DATE '9999-12-31' AS closed_on
FROM load_fact_delivery
UNION ALL SELECT 'dim_date', full_date::VARCHAR, effective_date, expiry_date FROM load_dim_date
UNION ALL SELECT 'dim_customer', customer_id, effective_date, expiry_date FROM load_dim_customer
UNION ALL SELECT 'dim_driver', driver_id, effective_date, expiry_date FROM load_dim_driver
UNION ALL SELECT 'dim_vehicle', vehicle_id, effective_date, expiry_date FROM load_dim_vehicle
UNION ALL SELECT 'dim_route', route_id, effective_date, expiry_date FROM load_dim_route
UNION ALL SELECT 'dim_package', package_id, effective_date, expiry_date FROM load_dim_package
UNION ALL SELECT 'dim_warehouse', warehouse_id, effective_date, expiry_date FROM load_dim_warehouse
