-- uses: load_dim_customer
SELECT customer_id, effective_date, expiry_date, is_current,
       customer_name, email, province, customer_type, loyalty_level, is_active
FROM load_dim_customer
