-- uses: stale_facts, first_staged
WITH usable AS (
    SELECT delivery_id
    FROM (
        SELECT delivery_id, unnest(['customer', 'driver', 'vehicle', 'route', 'package', 'warehouse']) AS dimension,
               unnest([customer_id, driver_id, vehicle_id, route_id, package_id, warehouse_id]) AS id
        FROM latest_deliveries WHERE delivery_time IS NOT NULL
    ) JOIN first_staged USING (dimension, id)
    GROUP BY delivery_id HAVING count(*) = 6
), judged AS (
    SELECT usable.delivery_id IS NOT NULL AS is_usable, stale_facts.delivery_id IS NOT NULL AS is_stale,
           date_trunc('month', fact.delivery_time) AS old_month,
           date_trunc('month', if(is_usable, source.delivery_time, fact.delivery_time)) AS new_month,
           [fact.delivery_status, if(is_usable, source.delivery_status, fact.delivery_status)] AS statuses,
           [fact.total_delivery_cost, if(is_usable, source.total_delivery_cost, fact.total_delivery_cost)] AS totals
    FROM latest_deliveries source LEFT JOIN load_fact_delivery fact USING (delivery_id)
    LEFT JOIN usable USING (delivery_id) LEFT JOIN stale_facts USING (delivery_id)
), both_states AS (
    SELECT *, unnest([false, true]) AS is_after, unnest([old_month, new_month]) AS first_day,
           unnest(statuses) = 'Delivered' AS is_completed, unnest(totals) AS total
    FROM judged
)
SELECT year(first_day)::INTEGER AS year, month(first_day)::INTEGER AS month,
       count(*) FILTER (NOT is_after) AS facts_before, count(*) FILTER (is_after) AS facts_after,
       count(*) FILTER (NOT is_after AND is_completed) AS completed_before,
       count(*) FILTER (is_after AND is_completed) AS completed_after,
       coalesce(sum(total) FILTER (NOT is_after), 0)::DECIMAL(18, 2) AS revenue_before,
       coalesce(sum(total) FILTER (is_after), 0)::DECIMAL(18, 2) AS revenue_after,
       count(*) FILTER (is_after AND old_month IS NULL) AS added,
       count(*) FILTER (is_after AND is_stale AND is_usable) AS corrected,
       count(*) FILTER (is_after AND is_stale AND NOT is_usable) AS blocked,
       count(*) FILTER (is_after AND old_month <> new_month) AS moved_in,
       count(*) FILTER (NOT is_after AND old_month <> new_month) AS moved_out
FROM both_states
WHERE first_day IS NOT NULL
GROUP BY first_day
