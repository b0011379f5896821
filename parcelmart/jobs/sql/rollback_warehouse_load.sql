-- uses: warehouse_table_names, warehouse_rows, run_days
WITH judged AS (
    SELECT *, (SELECT min(run_date) FROM (FROM run_days ORDER BY run_date DESC LIMIT 2)) AS first_undone
    FROM warehouse_rows
)
SELECT table_name,
       count(*) FILTER (added_on >= first_undone) AS removed_rows,
       count(*) FILTER (added_on < first_undone AND closed_on BETWEEN first_undone AND DATE '9999-12-30') AS reopened_rows,
       count(*) FILTER (added_on < first_undone) AS total_rows,
       count(*) FILTER (added_on < first_undone AND closed_on >= first_undone) AS current_rows,
       CASE WHEN table_name = 'fact_delivery'
            THEN coalesce(sum(total_delivery_cost) FILTER (added_on < first_undone), 0) END::DECIMAL(18, 2) AS revenue
FROM warehouse_table_names
LEFT JOIN judged USING (table_name)
LEFT JOIN load_fact_delivery ON id = delivery_id
GROUP BY table_name
