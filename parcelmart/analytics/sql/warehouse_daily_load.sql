-- uses: latest_deliveries, stage_warehouses
WITH events AS (
    SELECT warehouse_id, pickup_time AS moment, true AS is_pickup, if(departure_time > pickup_time, 1, 0) AS step
    FROM latest_deliveries WHERE warehouse_id IS NOT NULL AND pickup_time IS NOT NULL
    UNION ALL
    SELECT warehouse_id, departure_time, false, -1 FROM latest_deliveries WHERE departure_time > pickup_time
), pickups AS (
    SELECT *, sum(step) OVER (PARTITION BY warehouse_id ORDER BY moment) AS waiting FROM events QUALIFY is_pickup
)
SELECT warehouse_id, moment::DATE AS pickup_date, count(*) AS pickups, max(waiting)::BIGINT AS peak_waiting,
       capacity_packages, CASE WHEN capacity_packages > 0 THEN peak_waiting / capacity_packages END AS peak_load
FROM pickups
LEFT JOIN (SELECT DISTINCT ON (warehouse_id) * FROM stage_warehouses ORDER BY extract_date DESC) USING (warehouse_id)
GROUP BY warehouse_id, pickup_date, capacity_packages
