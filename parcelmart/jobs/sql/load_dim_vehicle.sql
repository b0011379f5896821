-- uses: stage_vehicles
WITH starts AS (
    SELECT * EXCLUDE (extract_date, source_file), extract_date AS effective_date,
           struct_pack(*COLUMNS(* EXCLUDE (extract_date, source_file))) AS tracked
    FROM stage_vehicles
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY vehicle_id ORDER BY extract_date)
)
SELECT row_number() OVER (ORDER BY effective_date, vehicle_id) AS vehicle_key,
       vehicle_id, plate_number, vehicle_type, brand, model, manufacture_year,
       try_cast(year(effective_date) - manufacture_year AS INTEGER) AS vehicle_age,
       capacity_kg, capacity_volume_m3, fuel_type, fuel_efficiency,
       last_service_date, next_service_date, insurance_expiry, gps_installed, status,
       effective_date,
       lead(effective_date, 1, DATE '9999-12-31') OVER (PARTITION BY vehicle_id ORDER BY effective_date) AS expiry_date,
       expiry_date = DATE '9999-12-31' AS is_current
FROM starts
