-- The record that counts for each customer: the first of the last run day that lists it.
-- uses: trimmed_customers
SELECT *
FROM trimmed_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY extract_date DESC, row_id) = 1
