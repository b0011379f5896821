-- uses: mart_delivery_performance, mart_resource_performance, mart_customer_analytics
SELECT DATE '2025-06-30' AS report_date,
       today.total_deliveries AS today_deliveries, today.total_revenue AS today_revenue,
       recent.*, resources.*, customers.*
FROM (SELECT avg(on_time_percentage) AS monthly_on_time_rate
      FROM mart_delivery_performance WHERE date_value >= DATE '2025-06-30' - 30) recent
POSITIONAL JOIN (SELECT count(*) FILTER (resource_type = 'DRIVER' AND status = 'Active') AS active_drivers,
                        count(*) FILTER (resource_type = 'VEHICLE' AND status = 'Available') AS available_vehicles
                 FROM mart_resource_performance) resources
POSITIONAL JOIN (SELECT count(*) FILTER (is_active) AS active_customers,
                        count(*) FILTER (days_since_last_order > 90) AS inactive_customers
                 FROM mart_customer_analytics) customers
POSITIONAL JOIN (FROM mart_delivery_performance WHERE date_value = DATE '2025-06-30') today
