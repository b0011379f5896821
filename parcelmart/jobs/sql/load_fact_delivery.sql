-- uses: resolved_deliveries
SELECT delivery_id, extract_date AS load_date, strftime(delivery_time, '%Y%m%d')::INTEGER AS date_key,
       customer_id, customer_version, driver_id, driver_version, vehicle_id, vehicle_version,
       route_id, route_version, package_id, package_version, warehouse_id, warehouse_version,
       COLUMNS('_time$|_km|_liters|_cost|_method|_status|_flag'),
       try_cast(trunc((epoch(delivery_time) - epoch(departure_time)) / 60) AS INTEGER) AS delivery_duration_min,
       year(delivery_time)::INTEGER AS year, month(delivery_time)::INTEGER AS month
FROM resolved_deliveries
WHERE len(missing) = 0
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY extract_date) = 1
