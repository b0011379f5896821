-- uses: latest_routes, latest_deliveries
SELECT route_id, origin_province, destination_province, average_time_min AS planned_min,
       count(delivery_id) AS deliveries,
       count(*) FILTER (arrival_time > departure_time) AS timed_deliveries,
       avg(epoch(arrival_time) - epoch(departure_time)) FILTER (arrival_time > departure_time) / 60 AS avg_travel_min,
       avg_travel_min - planned_min AS avg_delay_min,
       avg(on_time_flag::INTEGER) AS on_time_rate,
       coalesce(sum(total_delivery_cost), 0)::DECIMAL(18, 2) AS revenue
FROM latest_routes LEFT JOIN latest_deliveries USING (route_id)
GROUP BY route_id, origin_province, destination_province, average_time_min
