-- uses: customer_change_detection, stage_customers
WITH days AS (
    SELECT *, lag(change) OVER (PARTITION BY customer_id ORDER BY extract_date) = 'MISSING' AS was_missing
    FROM customer_change_detection
), events AS (
    SELECT customer_id, extract_date,
           CASE WHEN change = 'MISSING' THEN CASE WHEN NOT was_missing THEN 'DELETED' END
                WHEN was_missing THEN 'RETURNED'
                ELSE nullif(change, 'SAME') END AS event
    FROM days
    WHERE event IS NOT NULL
)
SELECT customer_id, extract_date AS effective_date,
       lead(extract_date, 1, DATE '9999-12-31') OVER later AS expiry_date, lead(event) OVER later IS NULL AS is_current,
       event AS opened_by, lead(event) OVER later AS closed_by, province, loyalty_level
FROM events LEFT JOIN stage_customers USING (customer_id, extract_date)
WINDOW later AS (PARTITION BY customer_id ORDER BY extract_date)
QUALIFY event <> 'DELETED'
