SELECT DISTINCT row_id, if(trim(delivery_id, ' ') <> '', 'RAW', 'QUARANTINE') AS destination,
       extract_date AS ingestion_date, delivery_id, customer_id, delivery_time, total_delivery_cost
FROM delivery_extracts
