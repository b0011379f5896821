-- uses: latest_deliveries
WITH best AS (
    SELECT customer_id, payment_method, count(*) AS payment_count,
           (sum(count(*)) OVER (PARTITION BY customer_id))::BIGINT AS total_deliveries
    FROM latest_deliveries
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, payment_method
    QUALIFY rank() OVER (PARTITION BY customer_id ORDER BY count(*) DESC) = 1
)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY payment_method NULLS FIRST)::INTEGER AS choice,
       payment_method, payment_count, total_deliveries, count(*) OVER (PARTITION BY customer_id)::INTEGER AS tied_methods
FROM best
