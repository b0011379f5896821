-- Delivery performance per day, month and quarter.
-- uses: load_fact_delivery
SELECT date_type, date_value, year(date_value)::INTEGER AS year, month(date_value)::INTEGER AS month,
       monthname(date_value) AS month_name, quarter(date_value)::INTEGER AS quarter, dayname(date_value) AS day_of_week,
       count(*) AS total_deliveries,
       count(*) FILTER (delivery_status = 'Delivered') AS completed_deliveries,
       count(*) FILTER (delivery_status = 'Pending') AS pending_deliveries,
       count(*) FILTER (delivery_status = 'In Transit') AS in_transit_deliveries,
       count(*) FILTER (delivery_status = 'Failed') AS failed_deliveries,
       count(*) FILTER (returned_flag) AS returned_deliveries,
       count(*) FILTER (on_time_flag) AS on_time_deliveries,
       count(*) FILTER (NOT on_time_flag) AS late_deliveries,
       count(*) FILTER (damaged_flag) AS damaged_deliveries,
       round((100 * on_time_deliveries / nullif(total_deliveries, 0))::DECIMAL(38, 10), 2)::DOUBLE AS on_time_percentage,
       round((100 * completed_deliveries / nullif(total_deliveries, 0))::DECIMAL(38, 10), 2)::DOUBLE AS completion_rate,
       round((100 * damaged_deliveries / nullif(total_deliveries, 0))::DECIMAL(38, 10), 2)::DOUBLE AS damage_rate,
       sum(distance_km)::DECIMAL(15, 2) AS total_distance_km,
       sum(fuel_used_liters)::DECIMAL(15, 2) AS total_fuel_used_liters,
       round(avg(delivery_duration_min)::DECIMAL(38, 10), 2)::DECIMAL(15, 2) AS avg_delivery_time_min,
       round((total_distance_km / nullif(greatest(total_fuel_used_liters, 0), 0))::DECIMAL(38, 10), 2)::DECIMAL(15, 2)
           AS avg_fuel_efficiency,
       count(DISTINCT (driver_id, driver_version)) AS active_drivers,
       count(DISTINCT (vehicle_id, vehicle_version)) AS active_vehicles,
       round((total_deliveries / active_drivers)::DECIMAL(38, 10), 2)::DECIMAL(10, 2) AS avg_deliveries_per_driver,
       round((total_deliveries / active_vehicles)::DECIMAL(38, 10), 2)::DECIMAL(10, 2) AS avg_deliveries_per_vehicle,
       sum(total_delivery_cost)::DECIMAL(18, 2) AS total_revenue,
       sum(fuel_cost)::DECIMAL(18, 2) AS total_fuel_cost,
       sum(toll_cost)::DECIMAL(18, 2) AS total_toll_cost,
       sum(insurance_cost)::DECIMAL(18, 2) AS total_insurance_cost,
       (total_fuel_cost + total_toll_cost + total_insurance_cost)::DECIMAL(18, 2) AS total_operating_cost,
       (total_revenue - total_operating_cost)::DECIMAL(18, 2) AS gross_profit,
       round((100 * gross_profit::DECIMAL(30, 2) / nullif(greatest(total_revenue, 0), 0))::DECIMAL(38, 10), 2)::DOUBLE
           AS profit_margin_pct
FROM (
    SELECT * EXCLUDE (year, month), unnest(['DAILY', 'MONTHLY', 'QUARTERLY']) AS date_type,
           date_trunc(unnest(['day', 'month', 'quarter']), delivery_time)::DATE AS date_value
    FROM load_fact_delivery
)
GROUP BY date_type, date_value
