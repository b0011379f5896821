-- No date, number or flag is longer than 50 characters as text, so all columns can be measured alike.
-- uses: stage_customers, stage_drivers, stage_vehicles, stage_routes, stage_packages, stage_warehouses, stage_deliveries
WITH staged (entity, extract_date, business_id, record) AS (
    SELECT 'customers', extract_date, customer_id, to_json(s) FROM stage_customers s
    UNION ALL SELECT 'drivers', extract_date, driver_id, to_json(s) FROM stage_drivers s
    UNION ALL SELECT 'vehicles', extract_date, vehicle_id, to_json(s) FROM stage_vehicles s
    UNION ALL SELECT 'routes', extract_date, route_id, to_json(s) FROM stage_routes s
    UNION ALL SELECT 'packages', extract_date, package_id, to_json(s) FROM stage_packages s
    UNION ALL SELECT 'warehouses', extract_date, warehouse_id, to_json(s) FROM stage_warehouses s
    UNION ALL SELECT 'deliveries', extract_date, delivery_id, to_json(s) FROM stage_deliveries s
), measured AS (
    SELECT entity, extract_date, business_id, column_name, length(record ->> column_name)::INTEGER AS value_length,
           CASE WHEN column_name IN ('address', 'source_file') THEN NULL
                WHEN column_name IN ('gender', 'postal_code', 'license_type') THEN 20
                WHEN regexp_matches(column_name, 'commune|district|base_city|model|region|province|country') THEN 100
                WHEN regexp_matches(column_name, '_name$|email|emergency_contact') THEN 200
                ELSE 50 END AS allowed
    FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM staged)
)
SELECT entity, extract_date, business_id, column_name, if(value_length IS NULL, 'NOT_NULL', 'TOO_LONG') AS rule,
       if(value_length IS NULL, NULL, allowed) AS max_length, value_length
FROM measured
WHERE value_length > allowed OR value_length IS NULL AND column_name IN ('customer_name', 'warehouse_name')
