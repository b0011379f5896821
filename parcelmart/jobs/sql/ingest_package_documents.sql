SELECT row_id, (generate_subscripts(packages, 1) - 1)::INTEGER AS position, unnest(packages, recursive := true),
       'JSON' AS source_system, extract_date AS ingestion_date
FROM package_documents
