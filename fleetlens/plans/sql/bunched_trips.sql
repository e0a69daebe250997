-- Trips of one route and direction with positions within 200 m and 60 s of each other.
WITH routes AS (
  SELECT trip_id, arg_min(route_id, call_id) AS route_id, arg_min(direction_id, call_id) AS direction_id
  FROM stop_calls JOIN stops USING (stop_id) GROUP BY trip_id),
placed AS (
  SELECT * FROM trip_positions JOIN routes USING (trip_id) WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT a.trip_id AS trip_a, b.trip_id AS trip_b, a.route_id, a.direction_id, a.timestamp AS at_a, b.timestamp AS at_b,
         sqrt(power((a.latitude - b.latitude) * 111000, 2) + power((a.longitude - b.longitude) * 85000, 2)) AS apart_m
  FROM placed a JOIN placed b
    ON a.route_id = b.route_id AND a.direction_id = b.direction_id AND a.trip_id < b.trip_id
   AND a.vehicle_id <> b.vehicle_id
   AND b.timestamp BETWEEN a.timestamp - INTERVAL 60 SECONDS AND a.timestamp + INTERVAL 60 SECONDS)
SELECT trip_a, trip_b, route_id, direction_id, least(min(at_a), min(at_b)), greatest(max(at_a), max(at_b)), min(apart_m)
FROM pairs WHERE apart_m <= 200 GROUP BY ALL
