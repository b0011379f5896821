-- uses: ingest_package_documents
SELECT extract_date, package_id, package_type,
       try_cast(COLUMNS('_kg|_cm')::VARCHAR AS DECIMAL(10, 2)),
       size_category, fragile, hazardous, temperature_control,
       try_cast(insurance_value::VARCHAR AS DECIMAL(15, 2)) AS insurance_value,
       'HDFS-' || extract_date AS source_file
FROM (
    SELECT ingestion_date AS extract_date, * EXCLUDE (package_id, package_type, size_category),
           nullif(trim(COLUMNS('package_id|package_type|size_category'), ' '), '')
    FROM ingest_package_documents
)
WHERE package_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY extract_date, package_id ORDER BY row_id, position) = 1
