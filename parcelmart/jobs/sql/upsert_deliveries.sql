-- uses: stage_deliveries
WITH writes AS (
    SELECT delivery_id, extract_date,
           struct_pack(customer_id, delivery_time, delivery_status, payment_status, total_delivery_cost) AS state
    FROM stage_deliveries
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY delivery_id ORDER BY extract_date)
)
SELECT delivery_id, unnest(arg_max(state, extract_date)), min(extract_date) AS inserted_on,
       (count(*) - 1)::INTEGER AS updates, CASE WHEN count(*) > 1 THEN max(extract_date) END AS updated_on
FROM writes
GROUP BY delivery_id
