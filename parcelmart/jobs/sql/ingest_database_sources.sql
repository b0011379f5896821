-- uses: raw_ids
SELECT entity, ingestion_date, source_system,
       count(*) AS records, count(*) - count(id) AS null_ids, count(DISTINCT id) AS distinct_ids
FROM raw_ids
WHERE source_system = 'SQLITE'
GROUP BY ALL
