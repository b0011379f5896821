-- uses: latest_deliveries, load_dim_customer, load_dim_driver, load_dim_route
SELECT delivery_id, delivered_on,
       d.customer_id, c.effective_date AS customer_version, province, loyalty_level,
       d.driver_id, v.effective_date AS driver_version, rating,
       d.route_id, r.effective_date AS route_version, region
FROM (SELECT *, delivery_time::DATE AS delivered_on FROM latest_deliveries WHERE delivery_time IS NOT NULL) d
LEFT JOIN load_dim_customer c
       ON c.customer_id = d.customer_id AND c.effective_date <= delivered_on AND delivered_on < c.expiry_date
LEFT JOIN load_dim_driver v
       ON v.driver_id = d.driver_id AND v.effective_date <= delivered_on AND delivered_on < v.expiry_date
LEFT JOIN load_dim_route r
       ON r.route_id = d.route_id AND r.effective_date <= delivered_on AND delivered_on < r.expiry_date
