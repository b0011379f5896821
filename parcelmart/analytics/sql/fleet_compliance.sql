-- uses: load_fact_delivery, load_dim_driver, load_dim_vehicle, load_dim_package
SELECT *
FROM (
    SELECT delivery_id, unnest(['LICENSE', 'INSURANCE', 'SERVICE', 'OVERLOAD']) AS breach,
           delivery_time::DATE AS delivered_on, f.driver_id, f.vehicle_id,
           (delivered_on - unnest([license_expiry, insurance_expiry, next_service_date, NULL]))::INTEGER AS days_over,
           unnest([NULL, NULL, NULL, weight_kg - capacity_kg])::DECIMAL(15, 2) AS kg_over
    FROM load_fact_delivery f
    JOIN load_dim_driver d ON d.driver_id = f.driver_id AND d.effective_date = driver_version
    JOIN load_dim_vehicle v ON v.vehicle_id = f.vehicle_id AND v.effective_date = vehicle_version
    JOIN load_dim_package p ON p.package_id = f.package_id AND p.effective_date = package_version
)
WHERE days_over > 0 OR kg_over > 0
