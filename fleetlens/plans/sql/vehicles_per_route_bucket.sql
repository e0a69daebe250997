-- Distinct vehicles and pings per five-minute bucket and route.
SELECT to_timestamp((epoch_us("timestamp") // 300000000) * 300) AS "time", route_id,
       count(DISTINCT vehicle_id) AS vehicles, count(*) AS pings
FROM bus_history
GROUP BY 1, 2
