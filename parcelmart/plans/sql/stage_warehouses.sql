-- uses: trimmed_warehouses
SELECT extract_date, warehouse_id, warehouse_name, province, country, capacity_packages,
       manager_name, contact_number, operational_status,
       'HDFS-' || extract_date AS source_file
FROM trimmed_warehouses
WHERE warehouse_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY extract_date, warehouse_id ORDER BY row_id) = 1
