-- uses: ingest_vehicle_responses
SELECT extract_date, vehicle_id, plate_number, vehicle_type, brand, model,
       try_cast(manufacture_year AS INTEGER) AS manufacture_year,
       try_cast(capacity_kg::VARCHAR AS DECIMAL(10, 2)) AS capacity_kg,
       try_cast(capacity_volume_m3::VARCHAR AS DECIMAL(10, 2)) AS capacity_volume_m3,
       fuel_type,
       try_cast(fuel_efficiency::VARCHAR AS DECIMAL(10, 2)) AS fuel_efficiency,
       try_cast(regexp_extract(last_service_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS last_service_date,
       try_cast(regexp_extract(next_service_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS next_service_date,
       try_cast(regexp_extract(insurance_expiry, '^\d{4}-\d\d-\d\d$') AS DATE) AS insurance_expiry,
       gps_installed, status,
       'HDFS-' || extract_date AS source_file
FROM (
    SELECT ingestion_date AS extract_date, COLUMNS('row_id|position|_year|capacity_|_efficiency|gps_'),
           nullif(trim(COLUMNS('vehicle_id|plate_number|_type|brand|model|_service_date|_expiry|status'), ' '), '')
    FROM ingest_vehicle_responses
)
WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY extract_date, vehicle_id ORDER BY row_id, position) = 1
