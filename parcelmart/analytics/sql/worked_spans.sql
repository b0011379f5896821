-- The trips that took place, each from where its resource's earlier trips left off, so that none overlap.
-- uses: load_fact_delivery
WITH trips AS (
    SELECT unnest(['DRIVER', 'VEHICLE']) AS resource_type, unnest([driver_id, vehicle_id]) AS resource_identifier,
           departure_time, least(delivery_time, TIMESTAMP '2025-07-01') AS ends
    FROM load_fact_delivery
    WHERE departure_time < ends AND lower(delivery_status) IN ('delivered', 'completed', 'failed')
)
SELECT resource_type, resource_identifier, greatest(departure_time, max(ends) OVER earlier) AS starts, ends
FROM trips
WINDOW earlier AS (PARTITION BY resource_type, resource_identifier ORDER BY departure_time
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY starts < ends
