"""DuckDB SQL stating what the topic and feed queries return, as named constants.

Each constant is a complete statement over views named after the input
tables (``ping_messages``, ``vehicle_responses``, ``weather_responses``).
The shared pieces (decoding, validation, previous fix and speed) are common
table expressions, composed below.
"""

from __future__ import annotations

# Decoding and validation of every topic message.
CLASSIFIED_PINGS_CTE = r"""
decoded AS (
  SELECT seq, key, broker_ts, value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT', false) AS is_object
  FROM ping_messages
),
fields AS (
  SELECT seq, key, broker_ts, value, is_object,
         CASE WHEN is_object THEN json_extract_string(value, '$.vid') END AS vid,
         CASE WHEN is_object THEN json_extract_string(value, '$.tmstmp') END AS tmstmp,
         CASE WHEN is_object THEN json_extract_string(value, '$.lat') END AS lat_text,
         CASE WHEN is_object THEN json_extract_string(value, '$.lon') END AS lon_text,
         CASE WHEN is_object THEN json_extract_string(value, '$.rt') END AS rt,
         CASE WHEN is_object THEN json_extract_string(value, '$.rtdir') END AS rtdir,
         CASE WHEN is_object THEN json_extract_string(value, '$.des') END AS des,
         CASE WHEN is_object THEN json_extract_string(value, '$.prdctdn') END AS prdctdn,
         CASE WHEN is_object THEN json_extract_string(value, '$.weather.condition') END AS weather_condition,
         CASE WHEN is_object THEN TRY_CAST(json_extract_string(value, '$.weather.temperature') AS DOUBLE) END AS weather_temperature,
         CASE WHEN is_object THEN TRY_CAST(json_extract_string(value, '$.weather.wind_speed') AS DOUBLE) END AS weather_wind_speed,
         CASE WHEN is_object THEN TRY_CAST(json_extract_string(value, '$.timestamp_produced') AS TIMESTAMP) END AS timestamp_produced
  FROM decoded
),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(lat_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                   AND isfinite(TRY_CAST(lat_text AS DOUBLE)) THEN TRY_CAST(lat_text AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(lon_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                   AND isfinite(TRY_CAST(lon_text AS DOUBLE)) THEN TRY_CAST(lon_text AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(tmstmp, '[0-9]{8} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(tmstmp, '%Y%m%d %H:%M') END AS event_time
  FROM fields
),
classified AS (
  SELECT *,
         CASE WHEN NOT is_object THEN 'not_json'
              WHEN vid IS NULL OR vid = '' THEN 'no_vid'
              WHEN lat IS NULL OR lon IS NULL THEN 'bad_position'
              WHEN event_time IS NULL THEN 'bad_time' END AS reason,
         coalesce(length(vid) > 50, false) OR coalesce(length(rt) > 50, false)
           OR coalesce(length(rtdir) > 50, false)
           OR coalesce(length(weather_condition) > 100, false) AS long_text
  FROM typed
),
valid AS (
  SELECT seq, key, broker_ts, value, vid, rt, rtdir, des, prdctdn, tmstmp, event_time,
         lat_text, lon_text, lat, lon,
         coalesce(weather_condition, 'Unknown') AS weather_condition,
         coalesce(weather_temperature, 0.0) AS temperature,
         timestamp_produced, long_text AS too_long
  FROM classified WHERE reason IS NULL
)"""

# Previous valid fix in topic order, elapsed time, speed (hundredths, ties to
# even on the exact binary value) and the fence flag.
MOTION_CTE = CLASSIFIED_PINGS_CTE + r""",
chained AS (
  SELECT *,
         lag(seq) OVER w AS prev_seq, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon,
         lag(event_time) OVER w AS prev_event_time, lag(rt) OVER w AS prev_rt
  FROM valid WINDOW w AS (PARTITION BY vid ORDER BY seq)
),
raw AS (
  SELECT *, date_diff('second', prev_event_time, event_time) AS dt_s,
         sqrt(((lat - prev_lat) * 111000.0) * ((lat - prev_lat) * 111000.0)
              + ((lon - prev_lon) * 85000.0) * ((lon - prev_lon) * 85000.0))
           / date_diff('second', prev_event_time, event_time)::DOUBLE * 3.6 AS v
  FROM chained
),
split AS (
  SELECT *, v * 100.0 AS p, v * 134217729.0 - (v * 134217729.0 - v) AS hi FROM raw
),
motion AS (
  SELECT *,
         CASE WHEN dt_s > 0 THEN
           (CASE WHEN p - floor(p) = 0.5 AND ((hi * 100.0 - p) + (v - hi) * 100.0) > 0 THEN floor(p) + 1
                 WHEN p - floor(p) = 0.5 AND ((hi * 100.0 - p) + (v - hi) * 100.0) < 0 THEN floor(p)
                 ELSE round_even(p, 0) END) / 100.0
         ELSE 0.0 END AS speed,
         coalesce(lat BETWEEN 41.875 AND 41.890 AND lon BETWEEN -87.635 AND -87.615, false) AS inside
  FROM split
)"""


def _with(cte: str, body: str) -> str:
    return "WITH " + cte.strip() + "\n" + body.strip() + "\n"


PING_DECODE_SQL = _with(CLASSIFIED_PINGS_CTE, """
SELECT seq, key, is_object, vid, tmstmp, lat_text AS lat, lon_text AS lon, rt, rtdir, des, prdctdn,
       weather_condition, weather_temperature, weather_wind_speed, timestamp_produced
FROM fields""")

PING_VALIDATE_SQL = _with(CLASSIFIED_PINGS_CTE, """
SELECT seq, vid, rt, rtdir, des, tmstmp, event_time, lat_text, lon_text, lat, lon,
       weather_condition, temperature, timestamp_produced
FROM valid""")

PING_REJECTS_SQL = _with(CLASSIFIED_PINGS_CTE, """
SELECT seq, value, coalesce(reason, 'too_long') AS reason
FROM classified WHERE reason IS NOT NULL OR long_text""")

PREVIOUS_FIX_SQL = _with(MOTION_CTE, """
SELECT seq, vid, prev_seq, prev_lat, prev_lon, prev_event_time FROM motion""")

VEHICLE_SPEED_SQL = _with(MOTION_CTE, """
SELECT seq, vid, rt, event_time, dt_s, speed, inside FROM motion""")

GEOFENCE_FLAG_SQL = _with(MOTION_CTE, """
SELECT seq, vid, lat, lon, inside FROM motion""")

POINT_GEOMETRY_SQL = _with(CLASSIFIED_PINGS_CTE, """
SELECT seq, 'SRID=4326;POINT(' || lon_text || ' ' || lat_text || ')' AS geom, lon AS geom_lon, lat AS geom_lat
FROM valid""")

LATEST_PER_VEHICLE_SQL = _with(MOTION_CTE, """
SELECT vid, seq, rt, des, tmstmp, event_time, speed, inside, timestamp_produced
FROM motion QUALIFY row_number() OVER (PARTITION BY vid ORDER BY seq DESC) = 1""")

VEHICLE_ROUTE_CHANGES_SQL = _with(MOTION_CTE, """
SELECT seq, vid, prev_seq, prev_rt, rt FROM motion
WHERE prev_seq IS NOT NULL AND rt IS DISTINCT FROM prev_rt""")

GEOFENCE_ENTRIES_SQL = _with(MOTION_CTE, """
SELECT seq, vid, rt, event_time, prev_seq FROM motion
WHERE inside AND prev_seq IS NOT NULL
  AND NOT coalesce(prev_lat BETWEEN 41.875 AND 41.890 AND prev_lon BETWEEN -87.635 AND -87.615, false)""")

LATE_PING_REPORT_SQL = _with(MOTION_CTE, """
SELECT vid, count(*) AS pings, count(*) FILTER (WHERE dt_s = 0) AS repeats,
       count(*) FILTER (WHERE dt_s < 0) AS late, count(*) FILTER (WHERE dt_s > 0) AS forward,
       (count(*) - count(*) FILTER (WHERE dt_s > 0))::DOUBLE / count(*) AS share_zero_speed
FROM motion GROUP BY vid""")

SPEED_OUTLIERS_SQL = _with(MOTION_CTE, """
SELECT seq, vid, rt, speed, dt_s, prev_seq, lat, lon, prev_lat, prev_lon FROM motion WHERE speed > 120""")

VEHICLE_DAILY_SUMMARY_SQL = _with(MOTION_CTE, """
SELECT vid, CAST(event_time AS DATE) AS day, count(*) AS pings,
       coalesce(sum(CASE WHEN prev_seq IS NOT NULL THEN
         sqrt(((lat - prev_lat) * 111000.0) * ((lat - prev_lat) * 111000.0)
              + ((lon - prev_lon) * 85000.0) * ((lon - prev_lon) * 85000.0)) END), 0.0) AS distance_m,
       max(speed) AS max_speed, avg(speed) AS avg_speed,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM motion GROUP BY 1, 2""")

HOURLY_FLEET_ACTIVITY_SQL = _with(MOTION_CTE, """
SELECT date_trunc('hour', event_time) AS hour, rt, count(DISTINCT vid) AS vehicles,
       count(*) AS pings, count(*) FILTER (WHERE inside) AS inside, avg(speed) AS avg_speed
FROM motion GROUP BY 1, 2""")

FEED_LATENCY_SQL = _with(CLASSIFIED_PINGS_CTE, """
SELECT date_trunc('hour', event_time) AS hour, rt, count(*) AS pings,
       avg((epoch_us(timestamp_produced) - epoch_us(event_time)) / 1e6) AS avg_lag_s,
       max((epoch_us(timestamp_produced) - epoch_us(event_time)) / 1e6) AS max_lag_s
FROM valid WHERE timestamp_produced IS NOT NULL GROUP BY 1, 2""")

REJECT_SUMMARY_SQL = _with(CLASSIFIED_PINGS_CTE, """
, per_hour AS (
  SELECT date_trunc('hour', timezone('UTC', broker_ts)) AS hour, count(*) AS messages
  FROM ping_messages GROUP BY 1
), rejects AS (
  SELECT date_trunc('hour', timezone('UTC', broker_ts)) AS hour, coalesce(reason, 'too_long') AS reason,
         count(*) AS rejects
  FROM classified WHERE reason IS NOT NULL OR long_text GROUP BY 1, 2
)
SELECT r.hour, r.reason, r.rejects, p.messages, r.rejects::DOUBLE / p.messages AS share
FROM rejects r JOIN per_hour p USING (hour)""")

ROUTE_SPEED_FROM_TOPIC_SQL = _with(MOTION_CTE, """
SELECT make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS "time", rt AS route_id,
       count(*) AS pings, avg(speed) AS avg_speed
FROM motion WHERE NOT too_long GROUP BY 1, 2 ORDER BY 1""")

ROUTE_SPEED_WITHOUT_REPEATS_SQL = _with(CLASSIFIED_PINGS_CTE, """
, marked AS (
  SELECT *, lag(event_time) OVER w AS pe, lag(lat) OVER w AS pla, lag(lon) OVER w AS plo,
         lag(seq) OVER w AS ps
  FROM valid WINDOW w AS (PARTITION BY vid ORDER BY seq)
), kept AS (
  SELECT * FROM marked
  WHERE ps IS NULL OR NOT (event_time = pe AND lat = pla AND lon = plo)
), chained AS (
  SELECT *, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon,
         lag(event_time) OVER w AS prev_event_time
  FROM kept WINDOW w AS (PARTITION BY vid ORDER BY seq)
), raw AS (
  SELECT *, date_diff('second', prev_event_time, event_time) AS dt_s,
         sqrt(((lat - prev_lat) * 111000.0) * ((lat - prev_lat) * 111000.0)
              + ((lon - prev_lon) * 85000.0) * ((lon - prev_lon) * 85000.0))
           / date_diff('second', prev_event_time, event_time)::DOUBLE * 3.6 AS v
  FROM chained
), split AS (
  SELECT *, v * 100.0 AS p, v * 134217729.0 - (v * 134217729.0 - v) AS hi FROM raw
), speeds AS (
  SELECT *, CASE WHEN dt_s > 0 THEN
           (CASE WHEN p - floor(p) = 0.5 AND ((hi * 100.0 - p) + (v - hi) * 100.0) > 0 THEN floor(p) + 1
                 WHEN p - floor(p) = 0.5 AND ((hi * 100.0 - p) + (v - hi) * 100.0) < 0 THEN floor(p)
                 ELSE round_even(p, 0) END) / 100.0
         ELSE 0.0 END AS speed
  FROM split
)
SELECT make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS "time", rt,
       count(*) AS pings, avg(speed) AS avg_speed
FROM speeds GROUP BY 1, 2""")

HISTORY_ROWS_CONFORM_SQL = _with(MOTION_CTE, """
SELECT seq AS id, vid AS vehicle_id, rt AS route_id, rtdir AS direction_id, event_time AS "timestamp",
       lat AS latitude, lon AS longitude, 'SRID=4326;POINT(' || lon_text || ' ' || lat_text || ')' AS geom,
       speed, inside AS is_delayed, weather_condition, temperature, NOT too_long AS ok
FROM motion""")

PROCESS_PING_TOPIC_SQL = _with(MOTION_CTE, """
SELECT seq AS id, vid AS vehicle_id, rt AS route_id, rtdir AS direction_id, event_time AS "timestamp",
       lat AS latitude, lon AS longitude, 'SRID=4326;POINT(' || lon_text || ' ' || lat_text || ')' AS geom,
       speed, inside AS is_delayed, weather_condition, temperature
FROM motion WHERE NOT too_long""")

LIVE_VIEW_AS_OF_SQL = _with(MOTION_CTE, """
SELECT 'bus:' || vid AS key, rt AS route, des AS dest, speed AS velocity,
       CASE WHEN inside THEN 'True' ELSE 'False' END AS risk, tmstmp AS last_updated,
       timestamp_produced + INTERVAL 300 SECOND AS expires_at
FROM motion
WHERE timestamp_produced <= TIMESTAMP '2024-03-05 12:00:00'
QUALIFY row_number() OVER (PARTITION BY vid ORDER BY seq DESC) = 1
   AND timestamp_produced + INTERVAL 300 SECOND > TIMESTAMP '2024-03-05 12:00:00'""")

# The landed poll responses: good polls flattened, one row per vehicle element.
FLAT_VEHICLES_CTE = r"""
polls AS (
  SELECT DISTINCT poll_id, polled_at, status, body FROM vehicle_responses
),
checked AS (
  SELECT *, coalesce(status = 200 AND json_valid(body)
                     AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
                     AND CASE WHEN json_valid(body)
                              THEN json_type(body, '$."bustime-response".vehicle') END = 'ARRAY', false) AS ok
  FROM polls
),
flat AS (
  SELECT poll_id, polled_at, pos,
         json_extract(body, '$."bustime-response".vehicle[' || pos || ']') AS element
  FROM (SELECT poll_id, polled_at, body,
               unnest(range(json_array_length(json_extract(body, '$."bustime-response".vehicle'))::BIGINT)) AS pos
        FROM checked WHERE ok)
),
vehicles AS (
  SELECT poll_id, polled_at, pos::INTEGER AS pos,
         json_extract_string(element, '$.vid') AS vid, json_extract_string(element, '$.tmstmp') AS tmstmp,
         json_extract_string(element, '$.lat') AS lat, json_extract_string(element, '$.lon') AS lon,
         json_extract_string(element, '$.rt') AS rt, json_extract_string(element, '$.rtdir') AS rtdir,
         json_extract_string(element, '$.des') AS des, json_extract_string(element, '$.prdctdn') AS prdctdn
  FROM flat
)"""

VEHICLE_FLATTEN_SQL = _with(FLAT_VEHICLES_CTE, """
SELECT poll_id, polled_at, pos, vid, tmstmp, lat, lon, rt, rtdir, des, prdctdn FROM vehicles""")

ROUTE_FILTER_SQL = _with(FLAT_VEHICLES_CTE, """
SELECT poll_id, pos, vid, rt FROM vehicles
WHERE rt IN ('3', '4', '9', '20', '66', '146', '147', '151')""")

POLL_COUNTS_SQL = _with(FLAT_VEHICLES_CTE, """
SELECT poll_id, polled_at, status, ok,
       CASE WHEN ok THEN json_array_length(json_extract(body, '$."bustime-response".vehicle')) ELSE 0 END::BIGINT AS vehicles
FROM checked""")

POLL_HEALTH_SQL = _with(FLAT_VEHICLES_CTE, """
, counts AS (
  SELECT polled_at, status, ok,
         CASE WHEN ok THEN json_array_length(json_extract(body, '$."bustime-response".vehicle')) ELSE 0 END AS vehicles
  FROM checked
), hours AS (
  SELECT date_trunc('hour', timezone('UTC', polled_at)) AS hour, count(*) AS polls,
         count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed,
         count(*) FILTER (WHERE status = 200 AND (NOT ok OR vehicles = 0)) AS empty,
         sum(vehicles)::BIGINT AS vehicles
  FROM counts GROUP BY 1
)
SELECT hour, polls, failed, empty, vehicles,
       CASE WHEN polls - failed - empty > 0 THEN vehicles::DOUBLE / (polls - failed - empty) END AS mean_vehicles
FROM hours""")

# Good weather observations and the ten-minute cache's greedy thinning.
WEATHER_CTE = r"""
fetches AS (SELECT DISTINCT fetched_at, status, body FROM weather_responses),
good AS (
  SELECT fetched_at,
         json_extract_string(body, '$.weather[0].main') AS condition,
         json_extract(body, '$.main.temp')::DOUBLE AS temperature,
         json_extract(body, '$.wind.speed')::DOUBLE AS wind_speed
  FROM fetches
  WHERE status = 200 AND json_valid(body)
    AND CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
    AND json_extract_string(body, '$.weather[0].main') IS NOT NULL
    AND CASE WHEN json_valid(body) THEN json_type(body, '$.main.temp') END IN ('DOUBLE', 'BIGINT', 'UBIGINT')
    AND CASE WHEN json_valid(body) THEN json_type(body, '$.wind.speed') END IN ('DOUBLE', 'BIGINT', 'UBIGINT')
),
numbered AS (SELECT *, row_number() OVER (ORDER BY fetched_at) AS rn FROM good),
kept AS (
  SELECT * FROM (SELECT * FROM numbered ORDER BY rn LIMIT 1)
  UNION ALL
  SELECT n.* FROM kept k
  JOIN numbered n ON n.rn = (SELECT min(x.rn) FROM numbered x
                             WHERE epoch_us(x.fetched_at) >= epoch_us(k.fetched_at) + 600000000)
)"""

WEATHER_EXTRACT_SQL = "WITH RECURSIVE " + WEATHER_CTE.strip() + """
SELECT fetched_at, condition, temperature, wind_speed FROM good
"""

WEATHER_REFRESH_SQL = "WITH RECURSIVE " + WEATHER_CTE.strip() + """
SELECT fetched_at, condition, temperature, wind_speed FROM kept
"""

WEATHER_ENRICH_SQL = "WITH RECURSIVE " + WEATHER_CTE.strip() + ",\n" + FLAT_VEHICLES_CTE.strip() + """
SELECT v.poll_id, v.pos, v.vid, v.polled_at, k.fetched_at AS weather_fetched_at,
       coalesce(k.condition, 'Unknown') AS condition, coalesce(k.temperature, 0.0) AS temperature,
       k.wind_speed
FROM vehicles v ASOF LEFT JOIN kept k ON v.polled_at >= k.fetched_at
"""

WEATHER_STALENESS_SQL = "WITH RECURSIVE " + WEATHER_CTE.strip() + ",\n" + FLAT_VEHICLES_CTE.strip() + """
, attached AS (
  SELECT c.polled_at, k.fetched_at AS wf
  FROM (SELECT * FROM checked WHERE ok) c ASOF LEFT JOIN kept k ON c.polled_at >= k.fetched_at
)
SELECT date_trunc('hour', timezone('UTC', polled_at)) AS hour, count(*) AS polls,
       count(*) FILTER (WHERE wf IS NULL) AS no_weather,
       max((epoch_us(polled_at) - epoch_us(wf)) / 1e6) AS max_age_s,
       avg((epoch_us(polled_at) - epoch_us(wf)) / 1e6) AS avg_age_s
FROM attached GROUP BY 1
"""

WEATHER_OUTAGES_SQL = "WITH RECURSIVE " + WEATHER_CTE.strip() + """
, gaps AS (
  SELECT lag(fetched_at) OVER (ORDER BY fetched_at) AS gap_start, fetched_at AS gap_end FROM good
)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_s,
       (SELECT count(DISTINCT f.fetched_at) FROM weather_responses f
        WHERE f.fetched_at > gaps.gap_start AND f.fetched_at < gaps.gap_end) AS failed
FROM gaps
WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 600
"""

VEHICLE_REPORTING_GAPS_SQL = _with(MOTION_CTE, """
SELECT seq, vid, rt, prev_seq, prev_event_time, event_time, dt_s AS gap_s FROM motion WHERE dt_s > 600""")

FENCE_VISITS_SQL = _with(MOTION_CTE, """
, flagged AS (
  SELECT seq, vid, event_time, inside, prev_seq,
         coalesce(prev_lat BETWEEN 41.875 AND 41.890 AND prev_lon BETWEEN -87.635 AND -87.615, false) AS prev_inside
  FROM motion
), numbered AS (
  SELECT *, sum(CASE WHEN inside AND (prev_seq IS NULL OR NOT prev_inside) THEN 1 ELSE 0 END)
              OVER (PARTITION BY vid ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS visit_no
  FROM flagged
), visits AS (
  SELECT vid, visit_no, min(seq) AS entry_seq, arg_min(event_time, seq) AS entered_at,
         arg_max(event_time, seq) AS last_inside_at, count(*) AS pings_inside
  FROM numbered WHERE inside GROUP BY vid, visit_no
), exits AS (
  SELECT vid, visit_no, seq AS exit_seq, event_time AS exited_at
  FROM numbered WHERE NOT inside AND prev_seq IS NOT NULL AND prev_inside
)
SELECT v.vid, v.visit_no, v.entry_seq, v.entered_at, v.last_inside_at, v.pings_inside,
       e.exit_seq, e.exited_at, date_diff('second', v.entered_at, e.exited_at) AS dwell_s
FROM visits v LEFT JOIN exits e USING (vid, visit_no)""")

RESUME_SPEED_AFTER_STOP_SQL = _with(CLASSIFIED_PINGS_CTE, """
, fixes AS (
  SELECT seq, vid, lat, lon, event_time, false AS is_state FROM valid
  UNION ALL
  SELECT -9223372036854775808 AS seq, vid, lat, lon,
         make_timestamp(epoch_s * 1000000) AS event_time, true AS is_state
  FROM speed_state
), chained AS (
  SELECT *, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon,
         lag(event_time) OVER w AS prev_event_time, lag(is_state) OVER w AS prev_is_state
  FROM fixes WINDOW w AS (PARTITION BY vid ORDER BY seq)
), raw AS (
  SELECT *, date_diff('second', prev_event_time, event_time) AS dt_s,
         sqrt(((lat - prev_lat) * 111000.0) * ((lat - prev_lat) * 111000.0)
              + ((lon - prev_lon) * 85000.0) * ((lon - prev_lon) * 85000.0))
           / date_diff('second', prev_event_time, event_time)::DOUBLE * 3.6 AS v
  FROM chained
), split AS (
  SELECT *, v * 100.0 AS p, v * 134217729.0 - (v * 134217729.0 - v) AS hi FROM raw
)
SELECT seq, vid,
       CASE WHEN dt_s > 0 THEN
         (CASE WHEN p - floor(p) = 0.5 AND ((hi * 100.0 - p) + (v - hi) * 100.0) > 0 THEN floor(p) + 1
               WHEN p - floor(p) = 0.5 AND ((hi * 100.0 - p) + (v - hi) * 100.0) < 0 THEN floor(p)
               ELSE round_even(p, 0) END) / 100.0
       ELSE 0.0 END AS speed,
       coalesce(prev_is_state, false) AS from_state
FROM split WHERE NOT is_state""")

STREAM_LIVE_VIEW_SQL = LIVE_VIEW_AS_OF_SQL.replace("2024-03-05 12:00:00", "2024-03-06 00:00:00")

LIVE_SNAPSHOT_UPSERT_SQL = _with(MOTION_CTE, """
, fresh AS (
  SELECT 'bus:' || vid AS key, rt AS route, des AS dest, speed AS velocity,
         CASE WHEN inside THEN 'True' ELSE 'False' END AS risk, tmstmp AS last_updated,
         timezone('UTC', timestamp_produced + INTERVAL 300 SECOND) AS expires_at
  FROM motion
  WHERE timestamp_produced <= TIMESTAMP '2024-03-04 00:04:00'
  QUALIFY row_number() OVER (PARTITION BY vid ORDER BY seq DESC) = 1
), merged AS (
  SELECT * FROM fresh
  UNION ALL
  SELECT key, route, dest, velocity, risk, last_updated, expires_at FROM live_snapshot
  WHERE key NOT IN (SELECT key FROM fresh)
)
SELECT * FROM merged WHERE expires_at > TIMESTAMPTZ '2024-03-04 00:04:00+00'""")

LANDED_FEED_TO_HISTORY_SQL = "WITH RECURSIVE " + WEATHER_CTE.strip() + ",\n" + FLAT_VEHICLES_CTE.strip() + r"""
, messages AS (
  SELECT v.poll_id, v.pos, v.polled_at, v.vid, v.tmstmp, v.lat AS lat_text, v.lon AS lon_text, v.rt,
         v.rtdir, coalesce(k.condition, 'Unknown') AS weather_condition,
         coalesce(k.temperature, 0.0) AS temperature
  FROM vehicles v ASOF LEFT JOIN kept k ON v.polled_at >= k.fetched_at
  WHERE v.rt IN ('3', '4', '9', '20', '66', '146', '147', '151')
), typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(lat_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                   AND isfinite(TRY_CAST(lat_text AS DOUBLE)) THEN TRY_CAST(lat_text AS DOUBLE) END AS lat,
         CASE WHEN regexp_full_match(lon_text, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                   AND isfinite(TRY_CAST(lon_text AS DOUBLE)) THEN TRY_CAST(lon_text AS DOUBLE) END AS lon,
         CASE WHEN regexp_full_match(tmstmp, '[0-9]{8} [0-9]{1,2}:[0-9]{2}')
              THEN try_strptime(tmstmp, '%Y%m%d %H:%M') END AS event_time
  FROM messages
), valid AS (
  SELECT * FROM typed
  WHERE vid IS NOT NULL AND vid <> '' AND lat IS NOT NULL AND lon IS NOT NULL AND event_time IS NOT NULL
), chained AS (
  SELECT *, lag(lat) OVER w AS prev_lat, lag(lon) OVER w AS prev_lon,
         lag(event_time) OVER w AS prev_event_time
  FROM valid WINDOW w AS (PARTITION BY vid ORDER BY polled_at, poll_id, pos)
), raw AS (
  SELECT *, date_diff('second', prev_event_time, event_time) AS dt_s,
         sqrt(((lat - prev_lat) * 111000.0) * ((lat - prev_lat) * 111000.0)
              + ((lon - prev_lon) * 85000.0) * ((lon - prev_lon) * 85000.0))
           / date_diff('second', prev_event_time, event_time)::DOUBLE * 3.6 AS v
  FROM chained
), split AS (
  SELECT *, v * 100.0 AS p, v * 134217729.0 - (v * 134217729.0 - v) AS hi FROM raw
)
SELECT poll_id, pos, vid AS vehicle_id, rt AS route_id, rtdir AS direction_id, event_time AS "timestamp",
       lat AS latitude, lon AS longitude, 'SRID=4326;POINT(' || lon_text || ' ' || lat_text || ')' AS geom,
       CASE WHEN dt_s > 0 THEN
         (CASE WHEN p - floor(p) = 0.5 AND ((hi * 100.0 - p) + (v - hi) * 100.0) > 0 THEN floor(p) + 1
               WHEN p - floor(p) = 0.5 AND ((hi * 100.0 - p) + (v - hi) * 100.0) < 0 THEN floor(p)
               ELSE round_even(p, 0) END) / 100.0
       ELSE 0.0 END AS speed,
       coalesce(lat BETWEEN 41.875 AND 41.890 AND lon BETWEEN -87.635 AND -87.615, false) AS is_delayed,
       weather_condition, temperature
FROM split
WHERE NOT (coalesce(length(vid) > 50, false) OR coalesce(length(rt) > 50, false)
           OR coalesce(length(rtdir) > 50, false) OR coalesce(length(weather_condition) > 100, false))
"""

TOPIC_SQL = {
    "live_snapshot_upsert": LIVE_SNAPSHOT_UPSERT_SQL,
    "stream_vehicle_flatten": VEHICLE_FLATTEN_SQL,
    "stream_poll_counts": POLL_COUNTS_SQL,
    "stream_rejects": PING_REJECTS_SQL,
    "stream_reject_rate": REJECT_SUMMARY_SQL,
    "stream_vehicle_speed": VEHICLE_SPEED_SQL,
    "stream_process_ping_topic": PROCESS_PING_TOPIC_SQL,
    "stream_live_view": STREAM_LIVE_VIEW_SQL,
    "stream_weather_enrich": WEATHER_ENRICH_SQL,
    "resume_speed_after_stop": RESUME_SPEED_AFTER_STOP_SQL,
    "vehicle_reporting_gaps": VEHICLE_REPORTING_GAPS_SQL,
    "fence_visits": FENCE_VISITS_SQL,
    "ping_decode": PING_DECODE_SQL,
    "ping_validate": PING_VALIDATE_SQL,
    "ping_rejects": PING_REJECTS_SQL,
    "previous_fix": PREVIOUS_FIX_SQL,
    "vehicle_speed": VEHICLE_SPEED_SQL,
    "geofence_flag": GEOFENCE_FLAG_SQL,
    "point_geometry": POINT_GEOMETRY_SQL,
    "latest_per_vehicle": LATEST_PER_VEHICLE_SQL,
    "vehicle_route_changes": VEHICLE_ROUTE_CHANGES_SQL,
    "geofence_entries": GEOFENCE_ENTRIES_SQL,
    "late_ping_report": LATE_PING_REPORT_SQL,
    "speed_outliers": SPEED_OUTLIERS_SQL,
    "vehicle_daily_summary": VEHICLE_DAILY_SUMMARY_SQL,
    "hourly_fleet_activity": HOURLY_FLEET_ACTIVITY_SQL,
    "feed_latency": FEED_LATENCY_SQL,
    "reject_summary": REJECT_SUMMARY_SQL,
    "route_speed_from_topic": ROUTE_SPEED_FROM_TOPIC_SQL,
    "route_speed_without_repeats": ROUTE_SPEED_WITHOUT_REPEATS_SQL,
    "history_rows_conform": HISTORY_ROWS_CONFORM_SQL,
    "process_ping_topic": PROCESS_PING_TOPIC_SQL,
    "live_view_as_of": LIVE_VIEW_AS_OF_SQL,
}
