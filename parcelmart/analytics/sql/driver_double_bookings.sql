-- uses: latest_deliveries
SELECT trip.delivery_id, trip.driver_id, trip.vehicle_id, trip.departure_time, trip.arrival_time,
       count(*) AS clashes, min(other.delivery_id) AS first_clash_id
FROM latest_deliveries trip
JOIN latest_deliveries other ON other.driver_id = trip.driver_id AND other.vehicle_id <> trip.vehicle_id
 AND other.departure_time < trip.arrival_time AND trip.departure_time < other.arrival_time
WHERE trip.departure_time < trip.arrival_time AND other.departure_time < other.arrival_time
GROUP BY ALL
