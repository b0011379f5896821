-- Every current driver and vehicle with the facts that point at that version, if any.
-- uses: load_dim_driver, load_dim_vehicle, load_fact_delivery
SELECT 'DRIVER' AS resource_type, driver_key AS resource_key, d.driver_id AS resource_identifier,
       driver_name AS resource_name, license_type AS category, status, base_city AS base_location, rating AS avg_rating, f.*
FROM load_dim_driver d LEFT JOIN load_fact_delivery f ON f.driver_id = d.driver_id AND driver_version = effective_date
WHERE is_current
UNION ALL
SELECT 'VEHICLE', vehicle_key, v.vehicle_id, concat_ws(' ', brand, model), vehicle_type, status, NULL, NULL, f.*
FROM load_dim_vehicle v LEFT JOIN load_fact_delivery f ON f.vehicle_id = v.vehicle_id AND vehicle_version = effective_date
WHERE is_current
