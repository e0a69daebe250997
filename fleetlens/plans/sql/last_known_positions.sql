-- Each vehicle's latest stored row at or before 2024-03-04 00:00 UTC (ties: largest id).
SELECT vehicle_id, id, "timestamp", route_id, latitude, longitude, speed,
       (epoch_us(TIMESTAMPTZ '2024-03-04 00:00:00+00') - epoch_us("timestamp")) // 1000000 AS age_s
FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY "timestamp" DESC, id DESC) AS rn
  FROM bus_history
  WHERE "timestamp" <= TIMESTAMPTZ '2024-03-04 00:00:00+00'
)
WHERE rn = 1
