-- All customer records with their text trimmed.
SELECT row_id, extract_date, nullif(trim(COLUMNS(* EXCLUDE (row_id, extract_date)), ' '), '')
FROM customer_extracts
