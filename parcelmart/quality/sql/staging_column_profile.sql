-- uses: stage_customers, stage_drivers, stage_vehicles, stage_packages, stage_routes, stage_warehouses, stage_deliveries
WITH cells AS (
    SELECT 'customers' AS entity, * FROM (SELECT extract_date, COLUMNS(* EXCLUDE (extract_date, source_file))::VARCHAR FROM stage_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE extract_date)))
    UNION ALL
    SELECT 'drivers' AS entity, * FROM (SELECT extract_date, COLUMNS(* EXCLUDE (extract_date, source_file))::VARCHAR FROM stage_drivers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE extract_date)))
    UNION ALL
    SELECT 'vehicles' AS entity, * FROM (SELECT extract_date, COLUMNS(* EXCLUDE (extract_date, source_file))::VARCHAR FROM stage_vehicles)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE extract_date)))
    UNION ALL
    SELECT 'packages' AS entity, * FROM (SELECT extract_date, COLUMNS(* EXCLUDE (extract_date, source_file))::VARCHAR FROM stage_packages)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE extract_date)))
    UNION ALL
    SELECT 'routes' AS entity, * FROM (SELECT extract_date, COLUMNS(* EXCLUDE (extract_date, source_file))::VARCHAR FROM stage_routes)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE extract_date)))
    UNION ALL
    SELECT 'warehouses' AS entity, * FROM (SELECT extract_date, COLUMNS(* EXCLUDE (extract_date, source_file))::VARCHAR FROM stage_warehouses)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE extract_date)))
    UNION ALL
    SELECT 'deliveries' AS entity, * FROM (SELECT extract_date, COLUMNS(* EXCLUDE (extract_date, source_file))::VARCHAR FROM stage_deliveries)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE extract_date)))
), counted AS (
    SELECT *, count(value) OVER (PARTITION BY entity, column_name, value, extract_date) AS holders,
           min(extract_date) OVER (PARTITION BY entity, column_name, value) AS first_day
    FROM cells
)
SELECT entity, extract_date, column_name, count(*) AS staged_rows, count(*) - count(value) AS null_values,
       count(DISTINCT value) AS distinct_values, max(holders) AS top_count,
       count(DISTINCT value) FILTER (first_day = extract_date) AS new_values
FROM counted
GROUP BY ALL
