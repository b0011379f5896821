-- uses: mart_customer_analytics
WITH stored AS (
    SELECT 'raw' AS layer, extract_date AS row_date, nullif(COLUMNS('customer_(id|name)|phone|email|address|postal|province'), '')
    FROM customer_extracts
    UNION ALL BY NAME
    SELECT 'staging' AS layer, * FROM stage_customers WHERE extract_date = (SELECT max(extract_date) FROM customer_extracts)
    UNION ALL BY NAME
    SELECT 'warehouse' AS layer, effective_date AS row_date, * FROM load_dim_customer
    UNION ALL BY NAME
    SELECT 'mart' AS layer, * FROM mart_customer_analytics
), marked AS (
    SELECT *, coalesce(trim(customer_id, ' ') IN (SELECT customer_id FROM load_dim_customer WHERE is_current AND NOT is_active),
                       false) AS erased
    FROM stored
)
SELECT layer, row_date, customer_id, erased, if(erased, 'Erased', customer_name) AS customer_name,
       if(erased, NULL, phone) AS phone, if(erased, NULL, email) AS email, if(erased, NULL, address) AS address,
       if(erased, NULL, postal_code) AS postal_code, province, total_spent
FROM marked
