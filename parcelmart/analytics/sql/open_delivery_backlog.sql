-- uses: stage_deliveries
WITH days AS (
    SELECT extract_date AS run_date, lead(extract_date) OVER (ORDER BY extract_date) AS next_run
    FROM (SELECT DISTINCT extract_date FROM stage_deliveries)
), open_on AS (
    FROM days JOIN stage_deliveries ON extract_date <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, delivery_id ORDER BY extract_date DESC) = 1
        AND delivery_status IN ('Pending', 'In Transit')
)
SELECT coalesce(today.run_date, earlier.next_run) AS run_date,
       coalesce(today.warehouse_id, earlier.warehouse_id) AS warehouse_id,
       count(today.delivery_id) AS open_deliveries,
       count(today.delivery_id || earlier.delivery_id) AS carried_over,
       open_deliveries - carried_over AS opened,
       count(earlier.delivery_id) - carried_over AS cleared,
       coalesce(sum(today.total_delivery_cost), 0)::DECIMAL(18, 2) AS open_amount,
       max(today.run_date - today.pickup_time::DATE)::INTEGER AS oldest_days
FROM open_on today
FULL JOIN (FROM open_on WHERE next_run IS NOT NULL) earlier
    ON today.run_date = earlier.next_run AND today.delivery_id = earlier.delivery_id
    AND today.warehouse_id IS NOT DISTINCT FROM earlier.warehouse_id
GROUP BY 1, 2
