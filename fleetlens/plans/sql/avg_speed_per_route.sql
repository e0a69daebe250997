-- Mean stored speed per epoch-aligned five-minute bucket and route over the whole history.
SELECT to_timestamp((epoch_us("timestamp") // 300000000) * 300) AS "time",
       route_id,
       avg(speed) AS avg_speed
FROM bus_history
GROUP BY 1, 2
ORDER BY 1
