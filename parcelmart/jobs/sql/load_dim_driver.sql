-- uses: stage_drivers
WITH starts AS (
    SELECT * EXCLUDE (extract_date, source_file), extract_date AS effective_date,
           struct_pack(*COLUMNS(* EXCLUDE (extract_date, source_file, hire_date))) AS tracked
    FROM stage_drivers
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY driver_id ORDER BY extract_date)
)
SELECT row_number() OVER (ORDER BY effective_date, driver_id) AS driver_key,
       driver_id, driver_name, gender, date_of_birth,
       floor((effective_date - date_of_birth) / 365)::INTEGER AS age,
       phone, license_number, license_type, license_expiry, hire_date, experience_years,
       emergency_contact, employment_type, rating, status, base_city,
       effective_date,
       lead(effective_date, 1, DATE '9999-12-31') OVER (PARTITION BY driver_id ORDER BY effective_date) AS expiry_date,
       expiry_date = DATE '9999-12-31' AS is_current
FROM starts
