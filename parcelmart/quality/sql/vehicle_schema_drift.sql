-- uses: vehicle_elements
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY extract_date) AS records FROM vehicle_elements WHERE json_type(element) = 'OBJECT'
), fields AS (
    SELECT extract_date, records, field.key AS field_name, arg_max(field.type, field.id) = 'NULL' AS is_null
    FROM objects, json_each(element) field
    GROUP BY extract_date, records, row_id, position, field.key
)
SELECT extract_date, field_name, records, count(*) AS present, count(*) FILTER (is_null) AS null_values,
       min(extract_date) OVER (PARTITION BY field_name) AS first_seen,
       field_name IN ('vehicle_id', 'plate_number', 'vehicle_type', 'brand', 'model', 'manufacture_year', 'capacity_kg',
                      'capacity_volume_m3', 'fuel_type', 'fuel_efficiency', 'last_service_date', 'next_service_date',
                      'insurance_expiry', 'gps_installed', 'status', 'purchase_date') AS expected
FROM fields
GROUP BY extract_date, field_name, records
