"""Declared schemas of the raw feeds and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

_S = T.StringType()
_D = T.DoubleType()


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, _S) for n in names]


# Members of a ping message read by the pipeline. Everything is declared as
# text so a JSON number keeps its own digits and no member's type can make a
# well-formed object unreadable; numbers are parsed afterwards.
PING_WEATHER = T.StructType(_strings("condition", "temperature", "wind_speed"))
PING_FIELDS = ("vid", "tmstmp", "lat", "lon", "rt", "rtdir", "des", "prdctdn")
PING_VALUE = T.StructType(_strings(*PING_FIELDS, "weather", "timestamp_produced"))

# A message text is parsed inside an object of its own, followed by an end mark.
WRAPPED_PING = T.StructType([T.StructField("ping", PING_VALUE), *_strings("end", CORRUPT)])

# The landed ping topic.
PING_MESSAGES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("key", _S),
    T.StructField("value", _S),
])

# A vehicle element of a poll response, with the members the pipeline reads.
VEHICLE_ELEMENT = T.StructType(_strings(*PING_FIELDS))
VEHICLE_BODY = T.StructType([
    T.StructField("bustime-response", T.StructType([
        T.StructField("vehicle", T.ArrayType(_S)),
    ])),
    T.StructField(CORRUPT, _S),
])

VEHICLE_RESPONSES = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", _S),
])

# The members of a weather response needed for one observation.
WEATHER_BODY = T.StructType([
    T.StructField("weather", T.ArrayType(T.StructType([T.StructField("main", _S)]))),
    T.StructField("main", T.StructType([T.StructField("temp", _D)])),
    T.StructField("wind", T.StructType([T.StructField("speed", _D)])),
    T.StructField(CORRUPT, _S),
])

WEATHER_RESPONSES = T.StructType([
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", _S),
])

HISTORY_COLUMNS = ("id", "vehicle_id", "route_id", "direction_id", "timestamp",
                   "latitude", "longitude", "geom", "speed", "is_delayed",
                   "weather_condition", "temperature")

BUS_HISTORY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("vehicle_id", _S),
    T.StructField("route_id", _S),
    T.StructField("direction_id", _S),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("latitude", _D),
    T.StructField("longitude", _D),
    T.StructField("geom", _S),
    T.StructField("speed", _D),
    T.StructField("is_delayed", T.BooleanType()),
    T.StructField("weather_condition", _S),
    T.StructField("temperature", _D),
])

BUS_HISTORY_BY_DATE = T.StructType(
    BUS_HISTORY.fields + [T.StructField("event_date", T.DateType())])

LIVE_COLUMNS = ("key", "route", "dest", "velocity", "risk", "last_updated", "expires_at")

LIVE_VIEW = T.StructType([
    T.StructField("key", _S),
    T.StructField("route", _S),
    T.StructField("dest", _S),
    T.StructField("velocity", _D),
    T.StructField("risk", _S),
    T.StructField("last_updated", _S),
    T.StructField("expires_at", T.TimestampType()),
])

SPEED_STATE = T.StructType([
    T.StructField("vid", _S),
    T.StructField("lat", _D),
    T.StructField("lon", _D),
    T.StructField("epoch_s", T.LongType()),
])

STOPS = T.StructType([
    T.StructField("stop_id", T.LongType()),
    T.StructField("route_id", _S),
    T.StructField("direction_id", _S),
    T.StructField("stop_order", T.IntegerType()),
    T.StructField("stop_name", _S),
    T.StructField("latitude", _D),
    T.StructField("longitude", _D),
])

STOP_CALLS = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("trip_id", T.LongType()),
    T.StructField("vehicle_id", _S),
    T.StructField("stop_id", T.LongType()),
    T.StructField("scheduled_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
])

TRIP_POSITIONS = T.StructType([
    T.StructField("position_id", T.LongType()),
    T.StructField("trip_id", T.LongType()),
    T.StructField("vehicle_id", _S),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("latitude", _D),
    T.StructField("longitude", _D),
])
