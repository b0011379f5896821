-- uses: trimmed_customers, trimmed_drivers, trimmed_routes, trimmed_warehouses, trimmed_deliveries
SELECT entity, extract_date, business_id, count(*) AS records, count(DISTINCT row_id) AS distinct_row_ids,
       count(DISTINCT content) AS variants, min(row_id) AS kept_row_id
FROM (
    SELECT 'customers', extract_date, customer_id, row_id, to_json(struct_pack(*COLUMNS(* EXCLUDE (row_id))))
    FROM trimmed_customers
    UNION ALL
    SELECT 'drivers', extract_date, driver_id, row_id, to_json(struct_pack(*COLUMNS(* EXCLUDE (row_id))))
    FROM trimmed_drivers
    UNION ALL
    SELECT 'routes', extract_date, route_id, row_id, to_json(struct_pack(*COLUMNS(* EXCLUDE (row_id))))
    FROM trimmed_routes
    UNION ALL
    SELECT 'warehouses', extract_date, warehouse_id, row_id, to_json(struct_pack(*COLUMNS(* EXCLUDE (row_id))))
    FROM trimmed_warehouses
    UNION ALL
    SELECT 'deliveries', extract_date, delivery_id, row_id, to_json(struct_pack(*COLUMNS(* EXCLUDE (row_id))))
    FROM trimmed_deliveries
) listed (entity, extract_date, business_id, row_id, content)
WHERE business_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
