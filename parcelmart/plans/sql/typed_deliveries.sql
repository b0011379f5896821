-- All delivery records in their staged types, before deduplication.
-- uses: trimmed_deliveries
SELECT row_id, extract_date, delivery_id, customer_id, driver_id, vehicle_id, route_id, package_id, warehouse_id,
       try_strptime(regexp_extract(COLUMNS('_time$'), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'),
       try_cast(COLUMNS('_km|_liters')::VARCHAR AS DECIMAL(10, 2)),
       try_cast(COLUMNS('_cost')::VARCHAR AS DECIMAL(15, 2)),
       payment_method, payment_status, delivery_status,
       COLUMNS('_flag') <> 0
FROM trimmed_deliveries
WHERE delivery_id IS NOT NULL
