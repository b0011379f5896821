-- uses: typed_deliveries
SELECT * EXCLUDE (row_id), 'HDFS-' || extract_date AS source_file
FROM typed_deliveries
QUALIFY row_number() OVER (PARTITION BY extract_date, delivery_id ORDER BY row_id) = 1
