-- uses: raw_ids
SELECT entity, ingestion_date AS run_date, count(*) AS initial_records,
       count(*) - count(key) AS null_key_records,
       count(key) - count(DISTINCT key) AS duplicate_records,
       count(DISTINCT key) AS final_records,
       round((100 * final_records / initial_records)::DECIMAL(38, 10), 2)::DOUBLE AS retained_pct
FROM (SELECT *, nullif(trim(id, ' '), '') AS key FROM raw_ids)
GROUP BY entity, ingestion_date
