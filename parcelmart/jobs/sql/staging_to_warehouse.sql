-- uses: run_days, warehouse_table_names, warehouse_rows, resolved_deliveries
WITH staged AS (
    SELECT 'fact_delivery' AS table_name, extract_date AS run_date, count(*) AS staged_rows,
           count(*) FILTER (len(missing) > 0) AS skipped_rows
    FROM resolved_deliveries GROUP BY ALL
    UNION ALL SELECT 'dim_date', extract_date, count(DISTINCT delivery_time::DATE), 0 FROM stage_deliveries GROUP BY ALL
    UNION ALL SELECT 'dim_customer', extract_date, count(*), 0 FROM stage_customers GROUP BY ALL
    UNION ALL SELECT 'dim_driver', extract_date, count(*), 0 FROM stage_drivers GROUP BY ALL
    UNION ALL SELECT 'dim_vehicle', extract_date, count(*), 0 FROM stage_vehicles GROUP BY ALL
    UNION ALL SELECT 'dim_route', extract_date, count(*), 0 FROM stage_routes GROUP BY ALL
    UNION ALL SELECT 'dim_package', extract_date, count(*), 0 FROM stage_packages GROUP BY ALL
    UNION ALL SELECT 'dim_warehouse', extract_date, count(*), 0 FROM stage_warehouses GROUP BY ALL
)
SELECT run_date, table_name, coalesce(staged_rows, 0) AS staged_rows,
       count(*) FILTER (added_on = run_date) AS inserted_rows,
       count(*) FILTER (closed_on = run_date) AS expired_rows,
       coalesce(skipped_rows, 0) AS skipped_rows,
       count(*) FILTER (added_on <= run_date) AS total_rows
FROM (SELECT run_date, unnest((SELECT list(table_name) FROM warehouse_table_names)) AS table_name FROM run_days)
LEFT JOIN staged USING (run_date, table_name)
LEFT JOIN warehouse_rows USING (table_name)
GROUP BY ALL
