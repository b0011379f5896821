-- uses: stage_deliveries, load_fact_delivery
SELECT listed_on, count(*) AS deliveries,
       count(*) FILTER (load_date = listed_on) AS loaded_at_once,
       count(*) FILTER (load_date > listed_on) AS loaded_later,
       count(*) - count(load_date) AS never_loaded,
       avg(nullif(load_date - listed_on, 0)) AS avg_days_waited
FROM (SELECT delivery_id, min(extract_date) AS listed_on FROM stage_deliveries GROUP BY ALL)
LEFT JOIN load_fact_delivery USING (delivery_id)
GROUP BY listed_on
