-- uses: stage_customers, stage_drivers, stage_deliveries
SELECT entity, extract_date, column_name, count(*) AS staged_rows,
       count(*) - count(raw ->> column_name) AS missing_values,
       count(raw ->> column_name) - count(staged ->> column_name) AS lost_values,
       count(staged ->> column_name) AS valid_values
FROM (
    SELECT 'customers', extract_date, to_json(raw), to_json(staged),
           unnest(['date_of_birth', 'registration_date', 'is_active', 'email'])
    FROM stage_customers staged JOIN trimmed_customers raw USING (extract_date, customer_id)
    QUALIFY row_number() OVER (PARTITION BY extract_date, customer_id ORDER BY row_id) = 1
    UNION ALL
    SELECT 'drivers', extract_date, to_json(raw), to_json(staged),
           unnest(['date_of_birth', 'license_expiry', 'hire_date', 'experience_years', 'rating'])
    FROM stage_drivers staged JOIN trimmed_drivers raw USING (extract_date, driver_id)
    QUALIFY row_number() OVER (PARTITION BY extract_date, driver_id ORDER BY row_id) = 1
    UNION ALL
    SELECT 'deliveries', extract_date, to_json(raw), to_json(staged),
           unnest(['pickup_time', 'departure_time', 'arrival_time', 'delivery_time', 'distance_km',
                   'fuel_used_liters', 'base_cost', 'fuel_cost', 'toll_cost', 'insurance_cost',
                   'total_delivery_cost'])
    FROM stage_deliveries staged JOIN trimmed_deliveries raw USING (extract_date, delivery_id)
    QUALIFY row_number() OVER (PARTITION BY extract_date, delivery_id ORDER BY row_id) = 1
) kept (entity, extract_date, raw, staged, column_name)
GROUP BY ALL
