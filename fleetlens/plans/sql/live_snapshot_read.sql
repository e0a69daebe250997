-- Stored live rows still live at 2024-03-04 00:00 UTC, with vehicle id and age in seconds.
SELECT key, regexp_replace(key, '^bus:', '') AS vid, route, dest, velocity, risk, last_updated,
       expires_at,
       300 - (epoch_us(expires_at) - epoch_us(TIMESTAMPTZ '2024-03-04 00:00:00+00')) / 1e6 AS age_s
FROM live_snapshot
WHERE expires_at > TIMESTAMPTZ '2024-03-04 00:00:00+00'
