WITH times AS (
  SELECT stop_id, true AS actual, epoch(arrived_at) AS moment FROM stop_calls WHERE arrived_at IS NOT NULL
  UNION ALL
  SELECT stop_id, false, epoch(scheduled_at) FROM stop_calls WHERE scheduled_at IS NOT NULL),
gaps AS (SELECT *, moment - lag(moment) OVER (PARTITION BY stop_id, actual ORDER BY moment) AS gap FROM times),
waits AS (
  SELECT stop_id, actual, count(*) AS n, sum(gap * gap) / (2 * nullif(sum(gap), 0)) AS wait FROM gaps GROUP BY ALL),
named AS (SELECT stop_id, min(ROW(route_id, direction_id, stop_order, stop_name, latitude, longitude)) AS s
          FROM stops GROUP BY stop_id)
SELECT c.stop_id, s[1], s[2], coalesce(a.n, 0), a.wait, p.wait
FROM (SELECT DISTINCT stop_id FROM stop_calls) c
LEFT JOIN waits a ON a.actual AND a.stop_id IS NOT DISTINCT FROM c.stop_id
LEFT JOIN waits p ON NOT p.actual AND p.stop_id IS NOT DISTINCT FROM c.stop_id
LEFT JOIN named ON named.stop_id = c.stop_id
