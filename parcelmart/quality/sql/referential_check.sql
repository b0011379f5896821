-- uses: stage_deliveries, first_staged
SELECT extract_date, dimension, count(*) AS checked_rows, count(*) - count(id) AS null_rows,
       count(*) FILTER (first_day <= extract_date) AS resolved_rows,
       count(*) FILTER (first_day > extract_date) AS late_rows,
       count(id) FILTER (first_day IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (first_day IS NULL) AS orphan_ids
FROM (
    SELECT extract_date, unnest(['customer', 'driver', 'vehicle', 'route', 'package', 'warehouse']) AS dimension,
           unnest([customer_id, driver_id, vehicle_id, route_id, package_id, warehouse_id]) AS id
    FROM stage_deliveries
) LEFT JOIN first_staged USING (dimension, id)
GROUP BY ALL
