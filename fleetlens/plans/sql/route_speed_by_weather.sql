-- Pings, distinct vehicles and mean stored speed per route and weather condition.
SELECT route_id, weather_condition, count(*) AS pings,
       count(DISTINCT vehicle_id) AS vehicles, avg(speed) AS avg_speed
FROM bus_history
GROUP BY 1, 2
