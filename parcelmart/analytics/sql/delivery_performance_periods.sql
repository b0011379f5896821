-- uses: performance_of_periods
SELECT date_type, date_value, total_deliveries, completed_deliveries, on_time_deliveries, late_deliveries,
       damaged_deliveries, on_time_percentage, avg_delivery_time_min, active_drivers, active_vehicles,
       total_revenue, total_operating_cost, gross_profit
FROM performance_of_periods
WHERE date_type <> 'DAILY'
