-- Every vehicle's stored points numbered by time, then id.
SELECT vehicle_id,
       row_number() OVER (PARTITION BY vehicle_id ORDER BY "timestamp" NULLS LAST, id NULLS LAST) AS point_no,
       id, "timestamp", latitude, longitude, speed, route_id
FROM bus_history
