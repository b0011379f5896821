-- uses: stage_customers, stage_drivers, stage_vehicles, stage_routes, stage_packages, stage_warehouses
WITH staged (entity, extract_date, id, record) AS (
    SELECT 'customers', extract_date, customer_id, to_json(s) FROM stage_customers s
    UNION ALL SELECT 'drivers', extract_date, driver_id, to_json(s) FROM stage_drivers s
    UNION ALL SELECT 'vehicles', extract_date, vehicle_id, to_json(s) FROM stage_vehicles s
    UNION ALL SELECT 'routes', extract_date, route_id, to_json(s) FROM stage_routes s
    UNION ALL SELECT 'packages', extract_date, package_id, to_json(s) FROM stage_packages s
    UNION ALL SELECT 'warehouses', extract_date, warehouse_id, to_json(s) FROM stage_warehouses s
), compared AS (
    SELECT *, lag(record) OVER (PARTITION BY entity, id ORDER BY extract_date) AS before,
           unnest(json_keys(record)) AS column_name
    FROM staged
    QUALIFY before IS NOT NULL
), changed AS (
    SELECT *, count(*) OVER (PARTITION BY entity, id, extract_date) AS together
    FROM compared
    WHERE column_name NOT IN ('extract_date', 'source_file', 'registration_date', 'hire_date')
      AND (record ->> column_name) IS DISTINCT FROM (before ->> column_name)
)
SELECT entity, extract_date, column_name, count(*) AS changes, count(*) FILTER (together = 1) AS sole_changes
FROM changed
GROUP BY ALL
