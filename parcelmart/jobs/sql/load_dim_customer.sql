-- uses: stage_customers
WITH starts AS (
    SELECT * EXCLUDE (extract_date, source_file), extract_date AS effective_date,
           struct_pack(*COLUMNS(* EXCLUDE (extract_date, source_file, registration_date))) AS tracked
    FROM stage_customers
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY extract_date)
)
SELECT row_number() OVER (ORDER BY effective_date, customer_id) AS customer_key,
       customer_id, customer_name, gender, date_of_birth,
       floor((effective_date - date_of_birth) / 365)::INTEGER AS age,
       phone, email, address, commune, district, province, country, postal_code,
       customer_type, registration_date, loyalty_level, preferred_contact, is_active,
       effective_date,
       lead(effective_date, 1, DATE '9999-12-31') OVER (PARTITION BY customer_id ORDER BY effective_date) AS expiry_date,
       expiry_date = DATE '9999-12-31' AS is_current
FROM starts
