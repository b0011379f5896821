-- The record that counts for each route: the first of the last run day that lists it.
-- uses: trimmed_routes
SELECT *
FROM trimmed_routes
WHERE route_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY route_id ORDER BY extract_date DESC, row_id) = 1
