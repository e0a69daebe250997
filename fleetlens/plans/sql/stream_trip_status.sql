WITH p AS (
  SELECT trip_id, max(ROW("timestamp", position_id, latitude, longitude)) AS v FROM trip_positions
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY trip_id),
a AS (
  SELECT trip_id, max(ROW(arrived_at, call_id, stop_id, scheduled_at)) AS v FROM stop_calls
  WHERE arrived_at IS NOT NULL GROUP BY trip_id)
SELECT coalesce(p.trip_id, a.trip_id), p.v[1], p.v[3], p.v[4], a.v[3], a.v[1],
       CAST(epoch(a.v[1]) - epoch(a.v[4]) AS DOUBLE)
FROM p FULL JOIN a ON p.trip_id IS NOT DISTINCT FROM a.trip_id
