WITH delays AS (
  SELECT c.*, s.* EXCLUDE (stop_id), epoch(arrived_at) - epoch(scheduled_at) AS delay
  FROM stop_calls c JOIN (SELECT DISTINCT * FROM stops) s USING (stop_id)
  WHERE scheduled_at IS NOT NULL AND arrived_at IS NOT NULL),
gains AS (SELECT *, delay - lag(delay) OVER (PARTITION BY trip_id ORDER BY stop_order NULLS FIRST, call_id) AS gain
          FROM delays)
SELECT stop_id, route_id, latitude, longitude,
       coalesce(latitude BETWEEN 41.875 AND 41.890 AND longitude BETWEEN -87.635 AND -87.615, false),
       count(gain), avg(gain)
FROM gains WHERE gain IS NOT NULL GROUP BY ALL
