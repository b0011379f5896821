-- The fastest way with exactly 1, 2, 3 and more legs; no best way has more legs than there are provinces.
-- uses: route_performance
WITH RECURSIVE legs AS (
    SELECT origin_province AS origin, destination_province AS destination, avg_travel_min AS minutes
    FROM route_performance
    WHERE origin_province <> destination_province AND timed_deliveries > 0
), ways AS (
    SELECT origin, destination, minutes, 1 AS leg_count FROM legs
    UNION ALL
    SELECT ways.origin, legs.destination, min(ways.minutes + legs.minutes), leg_count + 1
    FROM ways JOIN legs ON legs.origin = ways.destination
    WHERE leg_count < (SELECT count(DISTINCT origin) FROM legs)
    GROUP BY ALL
)
SELECT origin AS origin_province, destination AS destination_province, min(minutes) AS total_min,
       min(minutes) FILTER (leg_count = 1) AS direct_min, min(leg_count) AS fewest_legs
FROM ways
WHERE origin <> destination
GROUP BY ALL
