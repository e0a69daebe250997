-- Share of stored pings inside the rectangle per five-minute bucket and route.
SELECT to_timestamp((epoch_us("timestamp") // 300000000) * 300) AS "time", route_id,
       count(*) AS pings,
       count(*) FILTER (WHERE is_delayed) AS inside,
       (count(*) FILTER (WHERE is_delayed))::DOUBLE / count(*) AS share
FROM bus_history
GROUP BY 1, 2
