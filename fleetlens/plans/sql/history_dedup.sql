-- History rows equal in every column but id collapsed to the smallest id, with their count.
SELECT min(id) AS id, vehicle_id, route_id, direction_id, "timestamp", latitude, longitude, geom,
       speed, is_delayed, weather_condition, temperature, count(*) AS copies
FROM bus_history
GROUP BY ALL
