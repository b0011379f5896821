-- uses: trimmed_routes
SELECT extract_date, route_id, origin_country, origin_province, destination_country, destination_province,
       try_cast(distance_km::VARCHAR AS DECIMAL(10, 2)) AS distance_km,
       try_cast(average_time_min::VARCHAR AS DECIMAL(10, 2)) AS average_time_min,
       road_type, traffic_level, toll_required <> 0 AS toll_required, region,
       'HDFS-' || extract_date AS source_file
FROM trimmed_routes
WHERE route_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY extract_date, route_id ORDER BY row_id) = 1
