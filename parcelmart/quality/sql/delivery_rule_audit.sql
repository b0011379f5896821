-- uses: latest_deliveries
SELECT delivery_id, 'TOTAL_MISMATCH' AS rule, extract_date,
       (total_delivery_cost - base_cost - fuel_cost - toll_cost - insurance_cost)::DECIMAL(18, 2) AS difference
FROM latest_deliveries WHERE difference <> 0
UNION ALL
SELECT delivery_id, 'NEGATIVE_AMOUNT', extract_date, NULL FROM latest_deliveries
WHERE base_cost < 0 OR fuel_cost < 0 OR toll_cost < 0 OR insurance_cost < 0 OR total_delivery_cost < 0
UNION ALL
SELECT delivery_id, 'TIME_ORDER', extract_date, NULL FROM latest_deliveries
WHERE departure_time < pickup_time OR arrival_time < greatest(pickup_time, departure_time)
   OR delivery_time < greatest(pickup_time, departure_time, arrival_time)
UNION ALL
SELECT delivery_id, 'NO_DELIVERY_TIME', extract_date, NULL FROM latest_deliveries
WHERE delivery_status = 'Delivered' AND delivery_time IS NULL
