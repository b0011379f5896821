-- uses: trimmed_customers
SELECT extract_date, customer_id, customer_name, gender,
       try_cast(regexp_extract(date_of_birth, '^\d{4}-\d\d-\d\d$') AS DATE) AS date_of_birth,
       regexp_replace(phone, '[^0-9+()\s\v-]', '', 'g') AS phone,
       CASE WHEN regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') THEN email END AS email,
       address, commune, district, province, country, postal_code, customer_type,
       try_cast(regexp_extract(registration_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS registration_date,
       loyalty_level, preferred_contact,
       CASE WHEN lower(is_active) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN lower(is_active) IN ('false', 'f', 'no', 'n', '0') THEN false END AS is_active,
       'HDFS-' || extract_date AS source_file
FROM trimmed_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY extract_date, customer_id ORDER BY row_id) = 1
