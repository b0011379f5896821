-- uses: stage_deliveries, stage_packages
SELECT delivery_id, package_id, d.extract_date AS delivery_seen, p.extract_date AS package_seen, package_type, fragile,
       CASE WHEN package_id IS NULL THEN 'NO_ID' WHEN package_seen IS NULL THEN 'WAITING'
            WHEN package_seen > delivery_seen THEN 'LATE' ELSE 'READY' END AS state
FROM (SELECT DISTINCT ON (delivery_id) * FROM stage_deliveries ORDER BY extract_date) d
LEFT JOIN (SELECT DISTINCT ON (package_id) * FROM stage_packages ORDER BY extract_date) p USING (package_id)
