SELECT extract_date AS run_date FROM customer_extracts
UNION SELECT extract_date FROM driver_extracts
UNION SELECT extract_date FROM vehicle_responses
UNION SELECT extract_date FROM package_documents
UNION SELECT extract_date FROM route_extracts
UNION SELECT extract_date FROM warehouse_extracts
UNION SELECT extract_date FROM delivery_extracts
