-- uses: worked_spans, first_staged
WITH versions AS (
    SELECT 'DRIVER' AS resource_type, driver_id AS resource_identifier, status, effective_date, expiry_date
    FROM load_dim_driver
    UNION ALL SELECT 'VEHICLE', vehicle_id, status, effective_date, expiry_date FROM load_dim_vehicle
), capacity AS (
    SELECT resource_type, resource_identifier,
           if(row_number() OVER (PARTITION BY resource_type, resource_identifier ORDER BY effective_date) = 1,
              least(effective_date, first_trip), effective_date)::TIMESTAMP AS starts,
           least(expiry_date, DATE '2025-07-01')::TIMESTAMP AS ends
    FROM versions
    NATURAL LEFT JOIN (SELECT resource_type, resource_identifier, min(starts)::DATE AS first_trip FROM worked_spans GROUP BY ALL)
    QUALIFY lower(status) IN ('active', 'available') AND starts < ends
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
       round((offered / 3600)::DECIMAL(38, 10), 2)::DECIMAL(15, 2) AS available_hours,
       round((worked / 3600)::DECIMAL(38, 10), 2)::DECIMAL(15, 2) AS working_hours,
       round(((worked - used) / 3600)::DECIMAL(38, 10), 2)::DECIMAL(15, 2) AS worked_unavailable_hours,
       round((100 * used / nullif(offered, 0))::DECIMAL(38, 10), 2)::DOUBLE AS utilization_rate
FROM totals
