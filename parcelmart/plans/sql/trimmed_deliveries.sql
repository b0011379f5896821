-- All delivery records with their text trimmed.
SELECT COLUMNS('row_id|_date|_km|_liters|_cost|_flag'),
       nullif(trim(COLUMNS('(delivery|customer|driver|vehicle|route|package|warehouse)_id|_time$|_method|_status'), ' '), '')
FROM delivery_extracts
