-- uses: vehicle_elements
SELECT row_id, position,
       unnest(json_transform(element, '{
           "vehicle_id": "VARCHAR", "plate_number": "VARCHAR", "vehicle_type": "VARCHAR", "brand": "VARCHAR",
           "model": "VARCHAR", "manufacture_year": "BIGINT", "capacity_kg": "DOUBLE", "capacity_volume_m3": "DOUBLE",
           "fuel_type": "VARCHAR", "fuel_efficiency": "DOUBLE", "last_service_date": "VARCHAR",
           "next_service_date": "VARCHAR", "insurance_expiry": "VARCHAR", "gps_installed": "BOOLEAN",
           "status": "VARCHAR", "purchase_date": "VARCHAR"}')),
       'API_JSON' AS source_system, extract_date AS ingestion_date
FROM vehicle_elements
