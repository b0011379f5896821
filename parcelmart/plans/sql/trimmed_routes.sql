-- All route records with their text trimmed.
SELECT row_id, extract_date, distance_km, average_time_min, toll_required,
       nullif(trim(COLUMNS('route_id|_country|_province|road_type|traffic_level|region'), ' '), '')
FROM route_extracts
