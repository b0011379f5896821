-- uses: readable_responses
SELECT entity, row_id, extract_date, declared, found,
       CASE WHEN NOT readable THEN 'UNREADABLE' WHEN found IS NULL THEN 'NO_ARRAY' WHEN declared IS NULL THEN 'NO_TOTAL'
            WHEN declared = found THEN 'OK' ELSE 'MISMATCH' END AS verdict
FROM (
    SELECT 'packages' AS entity, row_id, extract_date, total AS declared, len(packages) AS found, true AS readable
    FROM package_documents
    UNION ALL
    SELECT 'vehicles', row_id, extract_date,
           CASE WHEN json_type(document, '$.total_records') LIKE '%BIGINT' THEN try_cast(document ->> 'total_records' AS BIGINT)
                WHEN json_type(document, '$.total_records') = 'DOUBLE' AND try_cast(document ->> 'total_records' AS DOUBLE) % 1 = 0
                THEN try_cast(document ->> 'total_records' AS BIGINT) END,
           CASE WHEN json_type(document, '$.data') = 'ARRAY' THEN json_array_length(document, '$.data')::BIGINT END,
           document IS NOT NULL
    FROM readable_responses
)
