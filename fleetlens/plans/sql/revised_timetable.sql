-- Planned starts plus the median running times as driven at that hour, in whole minutes, never falling along a trip.
WITH calls AS (
  SELECT c.*, stop_order, first_value(c.stop_id) OVER t AS start_stop, first_value(scheduled_at) OVER t AS starts_at,
         epoch(arrived_at) - epoch(first_value(arrived_at) OVER t) AS run
  FROM stop_calls c JOIN stops USING (stop_id)
  WINDOW t AS (PARTITION BY trip_id ORDER BY stop_order, call_id)),
usual AS (
  SELECT stop_id, start_stop, hour(starts_at) AS start_hour, count(run) AS runs, median(run) AS usual_s
  FROM calls WHERE starts_at IS NOT NULL GROUP BY ALL),
own AS (
  SELECT c.*, runs, coalesce(usual_s, epoch(scheduled_at) - epoch(starts_at)) AS run_s
  FROM calls c JOIN usual u ON c.stop_id = u.stop_id AND c.start_stop = u.start_stop AND hour(starts_at) = start_hour
  WHERE scheduled_at IS NOT NULL)
SELECT call_id, trip_id, stop_id, scheduled_at, runs, run_s,
       make_timestamp(1000000 * CAST(max(floor((epoch(starts_at) + run_s + 30) / 60) * 60)
                      OVER (PARTITION BY trip_id ORDER BY stop_order, call_id) AS BIGINT))
FROM own
