-- The unchanged business id of every source record.
-- uses: ingest_vehicle_responses, ingest_package_documents
SELECT 'customers' AS entity, extract_date AS ingestion_date, 'CSV' AS source_system, customer_id AS id FROM customer_extracts
UNION ALL SELECT 'drivers', extract_date, 'CSV', driver_id FROM driver_extracts
UNION ALL SELECT 'vehicles', ingestion_date, source_system, vehicle_id FROM ingest_vehicle_responses
UNION ALL SELECT 'packages', ingestion_date, source_system, package_id FROM ingest_package_documents
UNION ALL SELECT 'routes', extract_date, 'SQLITE', route_id FROM route_extracts
UNION ALL SELECT 'warehouses', extract_date, 'SQLITE', warehouse_id FROM warehouse_extracts
UNION ALL SELECT 'deliveries', extract_date, 'SQLITE', delivery_id FROM delivery_extracts
