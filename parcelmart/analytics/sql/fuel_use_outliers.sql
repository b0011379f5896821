-- uses: trimmed_deliveries
SELECT delivery_id, vehicle_id, fuel_used_liters / distance_km AS liters_per_km,
       median(liters_per_km) OVER (PARTITION BY vehicle_id) AS median_liters_per_km,
       count(*) OVER (PARTITION BY vehicle_id) AS measured_deliveries
FROM (SELECT DISTINCT ON (delivery_id) * FROM trimmed_deliveries ORDER BY extract_date DESC, row_id)
WHERE delivery_id IS NOT NULL AND vehicle_id IS NOT NULL
  AND distance_km > 0 AND distance_km < 1e8 AND fuel_used_liters > 0 AND fuel_used_liters < 1e8
QUALIFY liters_per_km > 2 * median_liters_per_km
