-- uses: latest_deliveries
WITH days AS (
    SELECT driver_id, delivery_time::DATE AS day, count(*) AS deliveries, count(*) FILTER (on_time_flag) AS on_time
    FROM latest_deliveries
    GROUP BY ALL
)
SELECT today.driver_id, today.day AS date_value, today.deliveries AS day_deliveries,
       sum(recent.deliveries)::BIGINT AS trailing_deliveries, sum(recent.on_time)::BIGINT AS trailing_on_time,
       100 * trailing_on_time / trailing_deliveries AS on_time_percentage
FROM days today JOIN days recent ON recent.driver_id = today.driver_id AND recent.day BETWEEN today.day - 30 AND today.day
GROUP BY today.driver_id, today.day, today.deliveries
