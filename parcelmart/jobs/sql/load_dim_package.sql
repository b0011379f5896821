-- uses: stage_packages
WITH starts AS (
    SELECT * EXCLUDE (extract_date, source_file), extract_date AS effective_date,
           struct_pack(*COLUMNS(* EXCLUDE (extract_date, source_file))) AS tracked
    FROM stage_packages
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY package_id ORDER BY extract_date)
)
SELECT row_number() OVER (ORDER BY effective_date, package_id) AS package_key,
       * EXCLUDE (effective_date, tracked),
       effective_date,
       lead(effective_date, 1, DATE '9999-12-31') OVER (PARTITION BY package_id ORDER BY effective_date) AS expiry_date,
       expiry_date = DATE '9999-12-31' AS is_current
FROM starts
