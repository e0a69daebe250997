-- Pings, mean speed and share inside the rectangle per route and UTC hour of day.
SELECT route_id, hour(timezone('UTC', "timestamp")) AS hour_of_day, count(*) AS pings,
       avg(speed) AS avg_speed,
       (count(*) FILTER (WHERE is_delayed))::DOUBLE / count(*) AS inside_share
FROM bus_history
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
