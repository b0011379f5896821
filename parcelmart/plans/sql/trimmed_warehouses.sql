-- All warehouse records with their text trimmed.
SELECT row_id, extract_date, capacity_packages,
       nullif(trim(COLUMNS(* EXCLUDE (row_id, extract_date, capacity_packages)), ' '), '')
FROM warehouse_extracts
