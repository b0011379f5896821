-- uses: load_fact_delivery, load_dim_customer, load_dim_route
SELECT analysis_dimension, dimension_key, year, month, count(*) AS total_deliveries,
       count(DISTINCT customer_id) AS customer_count, sum(total_delivery_cost)::DECIMAL(18, 2) AS total_revenue,
       (sum(fuel_cost) + sum(toll_cost) + sum(insurance_cost))::DECIMAL(18, 2) AS total_cost,
       (total_revenue - total_cost)::DECIMAL(18, 2) AS gross_profit
FROM (
    SELECT fact.*, unnest(['PROVINCE', 'CUSTOMER_TYPE', 'REGION']) AS analysis_dimension,
           unnest([province, customer_type, region]) AS dimension_key
    FROM load_fact_delivery fact
    JOIN (FROM load_dim_customer WHERE is_current) USING (customer_id)
    JOIN (FROM load_dim_route WHERE is_current) USING (route_id)
)
WHERE dimension_key IS NOT NULL
GROUP BY analysis_dimension, dimension_key, year, month
