-- uses: typed_deliveries
SELECT warehouse_id, date_trunc('hour', pickup_time) AS window_start, window_start + INTERVAL 1 HOUR AS window_end,
       count(DISTINCT (delivery_id, pickup_time)) AS pickups,
       min(pickup_time) AS first_pickup, max(pickup_time) AS last_pickup
FROM typed_deliveries
WHERE warehouse_id IS NOT NULL AND pickup_time IS NOT NULL
GROUP BY warehouse_id, window_start
