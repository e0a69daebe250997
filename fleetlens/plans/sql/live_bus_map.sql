-- Every stored ping newer than five minutes before 2024-03-04 00:00 UTC, newest first.
SELECT "timestamp" AS "time", vehicle_id, route_id, latitude, longitude, speed, weather_condition
FROM bus_history
WHERE "timestamp" > TIMESTAMPTZ '2024-03-04 00:00:00+00' - INTERVAL 5 MINUTE
ORDER BY "time" DESC
