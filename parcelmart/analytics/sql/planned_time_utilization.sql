-- uses: worked_spans, first_staged
WITH listed AS (
    SELECT 'DRIVER' AS resource_type, driver_id AS id, start_time, end_time FROM driver_rosters
    UNION ALL SELECT 'VEHICLE', vehicle_id, start_time, end_time FROM vehicle_service_hours
), plans AS (
    SELECT resource_type, trim(id, ' ') AS resource_identifier,
           try_cast(regexp_extract(COLUMNS('_time'), '^ *(\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d) *$', 1) AS TIMESTAMP)
    FROM listed
), capacity AS (
    SELECT resource_type, resource_identifier, greatest(start_time, max(end_time) OVER earlier) AS starts,
           least(end_time, TIMESTAMP '2025-07-01') AS ends
    FROM plans
    WHERE start_time < end_time AND year(start_time) > 0
    WINDOW earlier AS (PARTITION BY resource_type, resource_identifier ORDER BY start_time
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY starts < ends
), seconds AS (
    SELECT resource_type, resource_identifier, epoch(ends) - epoch(starts) AS offered FROM capacity
    UNION ALL BY NAME
    SELECT resource_type, resource_identifier, epoch(ends) - epoch(starts) AS worked FROM worked_spans
    UNION ALL BY NAME
    SELECT resource_type, resource_identifier,
           greatest(0, epoch(least(c.ends, w.ends)) - epoch(greatest(c.starts, w.starts))) AS used
    FROM capacity c JOIN worked_spans w USING (resource_type, resource_identifier)
), totals AS (
    SELECT upper(dimension) AS resource_type, id AS resource_identifier, coalesce(sum(COLUMNS('offered|worked|used')), 0)
    FROM first_staged LEFT JOIN seconds ON upper(dimension) = resource_type AND id = resource_identifier
    WHERE dimension IN ('driver', 'vehicle')
    GROUP BY dimension, id
)
SELECT resource_type, resource_identifier,
       round((offered / 3600)::DECIMAL(38, 10), 2)::DECIMAL(15, 2) AS planned_hours,
       round((worked / 3600)::DECIMAL(38, 10), 2)::DECIMAL(15, 2) AS working_hours,
       round(((worked - used) / 3600)::DECIMAL(38, 10), 2)::DECIMAL(15, 2) AS worked_unplanned_hours,
       round((100 * used / nullif(offered, 0))::DECIMAL(38, 10), 2)::DOUBLE AS utilization_rate
FROM totals
