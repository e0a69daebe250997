"""Decoding the ping topic: one JSON text per message into typed fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions import utc_timestamp_text

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT,
                "allowSingleQuotes": "false"}

DECODED_COLUMNS = ("is_object", *schemas.PING_FIELDS, "weather_condition",
                   "weather_temperature", "weather_wind_speed", "timestamp_produced")

# A JSON number outside strings, after whatever lies between it and the number before.
_BEFORE_NUMBER = r'\G((?:[^"\d-]++|-(?!\d)|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)"
_AFTER_NUMBER = r"(?=\s*+(?:[,}\]]|$))"


def quoted_numbers(json: Column, mark: str = "") -> Column:
    """JSON text with every number turned into a string of the same digits, after ``mark``.

    The parser renders numbers anew (41.880 as 41.88) but keeps strings. One
    pass over the text skips whole strings. It ends at the first number that
    JSON doesn't allow, so broken text stays broken.
    """
    return F.regexp_replace(json, _BEFORE_NUMBER + _NUMBER + _AFTER_NUMBER, f'$1"{mark}$2"')


def parse_ping(value: Column) -> Column:
    """The message text parsed once against the declared ping schema.

    It is parsed as a member of an object that ends with a mark. The mark is
    found only if the text is one whole JSON value with nothing after it.
    """
    wrapped = F.concat(F.lit('{"ping":'), quoted_numbers(value), F.lit(',"end":""}'))
    return F.from_json(wrapped, schemas.WRAPPED_PING, JSON_OPTIONS)


def decoded_fields(parsed: Column, weather: Column) -> list[Column]:
    """Typed ping columns from a message's parsed struct and its parsed weather member.

    ``is_object`` is true only when the text is a JSON object; for anything
    else (arrays, scalars, truncated or broken text) every field is null.
    A JSON number keeps its digits as text; escapes are decoded. A ``weather``
    that is no object counts as missing.
    """
    ping = parsed["ping"]
    is_object = F.coalesce(parsed[schemas.CORRUPT].isNull() & parsed["end"].isNotNull() & ping.isNotNull(),
                           F.lit(False))

    def field(c: Column) -> Column:
        return F.when(is_object, c)

    return [
        is_object.alias("is_object"),
        *[field(ping[n]).alias(n) for n in schemas.PING_FIELDS],
        field(weather["condition"]).alias("weather_condition"),
        field(weather["temperature"].try_cast("double")).alias("weather_temperature"),
        field(weather["wind_speed"].try_cast("double")).alias("weather_wind_speed"),
        field(utc_timestamp_text(ping["timestamp_produced"])).alias("timestamp_produced"),
    ]


def computed_once(df: DataFrame, keep: list, *columns: Column) -> DataFrame:
    """``keep`` columns plus ``columns``, each evaluated exactly once per row.

    They sit in a one-row generator. Filters on them then stay above it instead
    of being pushed below and inlined, which would repeat costly expressions,
    such as a parse, once per reference.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def decode_pings(messages: DataFrame, keep: tuple[str, ...] = ("seq", "key")) -> DataFrame:
    """One row per message: ``keep`` columns, the text, and the decoded ping fields."""
    parsed = computed_once(messages, [*keep, "value"], parse_ping(F.col("value")).alias("_ping"))
    weather = F.from_json("_ping.ping.weather", schemas.PING_WEATHER, JSON_OPTIONS)
    parsed = computed_once(parsed, [*keep, "value", "_ping"], weather.alias("_weather"))
    return computed_once(parsed, [*keep, "value"], *decoded_fields(F.col("_ping"), F.col("_weather")))
