-- uses: mart_delivery_performance, load_fact_delivery
SELECT date_value, total_deliveries, on_time_deliveries, active_drivers, active_vehicles, total_revenue,
       count(DISTINCT load_date)::INTEGER AS refreshes, max(load_date) AS refreshed_on
FROM mart_delivery_performance JOIN load_fact_delivery ON delivery_time::DATE = date_value
GROUP BY ALL
