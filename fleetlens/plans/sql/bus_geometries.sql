-- Point geometry, time and vehicle of every stored ping.
SELECT "timestamp", geom, vehicle_id FROM bus_history
