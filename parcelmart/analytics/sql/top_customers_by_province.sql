-- uses: latest_customers, latest_deliveries
SELECT province, row_number() OVER (PARTITION BY province ORDER BY revenue DESC, customer_id)::INTEGER AS position,
       customer_id, customer_name, deliveries, revenue,
       revenue / nullif(greatest(sum(revenue) OVER (PARTITION BY province), 0), 0) AS revenue_share
FROM (
    SELECT province, customer_id, customer_name, count(*) AS deliveries,
           coalesce(sum(total_delivery_cost), 0)::DECIMAL(18, 2) AS revenue
    FROM latest_customers JOIN latest_deliveries USING (customer_id)
    WHERE province IS NOT NULL
    GROUP BY ALL
)
QUALIFY position <= 10
