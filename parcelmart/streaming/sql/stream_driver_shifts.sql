-- uses: typed_deliveries
WITH moments AS (
    SELECT driver_id, pickup_time, count(DISTINCT delivery_id) AS pickups,
           pickup_time > lag(pickup_time) OVER (PARTITION BY driver_id ORDER BY pickup_time) + INTERVAL 4 HOUR AS after_pause
    FROM typed_deliveries
    WHERE driver_id IS NOT NULL AND pickup_time IS NOT NULL
    GROUP BY driver_id, pickup_time
)
SELECT driver_id, min(pickup_time) AS shift_start, max(pickup_time) AS shift_end, sum(pickups)::BIGINT AS pickups
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY driver_id ORDER BY pickup_time) AS shift FROM moments)
GROUP BY driver_id, shift
