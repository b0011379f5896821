-- Every fact three times, with the label of one financial grouping and whether the label's version is current.
-- uses: load_fact_delivery, load_dim_customer, load_dim_route
SELECT f.*, unnest(['PROVINCE', 'CUSTOMER_TYPE', 'REGION']) AS analysis_dimension,
       unnest([c.province, c.customer_type, r.region]) AS label,
       unnest([c.is_current, c.is_current, r.is_current]) AS is_current
FROM load_fact_delivery f
JOIN load_dim_customer c ON c.customer_id = f.customer_id AND c.effective_date = customer_version
JOIN load_dim_route r ON r.route_id = f.route_id AND r.effective_date = route_version
