-- uses: stage_customers
WITH stays AS (
    SELECT customer_id, extract_date, loyalty_level AS to_level,
           lag(loyalty_level) OVER (PARTITION BY customer_id ORDER BY extract_date) AS from_level
    FROM stage_customers
    WHERE loyalty_level IS NOT NULL
    QUALIFY to_level IS DISTINCT FROM from_level
)
SELECT extract_date, from_level, to_level, count(*) AS customers, avg(held) AS avg_days_held
FROM (SELECT *, extract_date - lag(extract_date) OVER (PARTITION BY customer_id ORDER BY extract_date) AS held FROM stays)
WHERE from_level IS NOT NULL
GROUP BY ALL
