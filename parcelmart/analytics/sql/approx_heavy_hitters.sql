-- uses: latest_deliveries
SELECT dimension, business_id, count(*) AS estimated_deliveries,
       (sum(count(*)) OVER (PARTITION BY dimension))::BIGINT AS total_deliveries
FROM (
    SELECT unnest(['customer', 'route', 'warehouse']) AS dimension, unnest([customer_id, route_id, warehouse_id]) AS business_id
    FROM latest_deliveries
)
WHERE business_id IS NOT NULL
GROUP BY dimension, business_id
QUALIFY 100 * estimated_deliveries >= total_deliveries
