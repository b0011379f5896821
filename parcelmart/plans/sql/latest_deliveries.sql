-- The record that counts for each delivery: the first of the last run day that lists it.
-- uses: typed_deliveries
SELECT *
FROM typed_deliveries
WHERE delivery_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY delivery_id ORDER BY extract_date DESC, row_id) = 1
