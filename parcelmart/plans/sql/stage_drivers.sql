-- uses: trimmed_drivers
SELECT extract_date, driver_id, driver_name, gender,
       try_cast(regexp_extract(date_of_birth, '^\d{4}-\d\d-\d\d$') AS DATE) AS date_of_birth,
       regexp_replace(phone, '[^0-9+()\s\v-]', '', 'g') AS phone,
       license_number, license_type,
       try_cast(regexp_extract(license_expiry, '^\d{4}-\d\d-\d\d$') AS DATE) AS license_expiry,
       try_cast(regexp_extract(hire_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS hire_date,
       try_cast(regexp_extract(experience_years, '^[+-]?\d+$') AS INTEGER) AS experience_years,
       emergency_contact, employment_type,
       try_cast(regexp_extract(rating, '^[+-]?[\d.]+$') AS DECIMAL(3, 2)) AS rating,
       status, base_city,
       'HDFS-' || extract_date AS source_file
FROM trimmed_drivers
WHERE driver_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY extract_date, driver_id ORDER BY row_id) = 1
