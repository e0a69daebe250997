"""Ping validation: which messages are usable pings, and why the others are not."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import config
from fleetlens.functions import event_time, finite_number
from fleetlens.sources.topic import computed_once

# Reasons a message is quarantined, in the order they are checked.
REJECT_REASONS = ("not_json", "no_vid", "bad_position", "bad_time", "too_long")

VALID_COLUMNS = ("seq", "vid", "rt", "rtdir", "des", "tmstmp", "event_time", "lat_text",
                 "lon_text", "lat", "lon", "weather_condition", "temperature",
                 "timestamp_produced")


def classify_pings(decoded: DataFrame,
                   max_id_chars: int = config.MAX_ID_CHARS,
                   max_condition_chars: int = config.MAX_CONDITION_CHARS,
                   source_tz: str = "UTC") -> DataFrame:
    """Decoded messages with typed position and time, defaults, and a verdict.

    ``reason`` is the first check a message fails (null for a usable ping);
    ``too_long`` marks usable pings that break the history table's text
    limits. Coordinates and the event time are parsed once, here; the event
    time is read as a wall-clock time in ``source_tz``.
    """
    lat = finite_number(F.col("lat"))
    lon = finite_number(F.col("lon"))
    ts = event_time(F.col("tmstmp"), source_tz)
    others = [c for c in decoded.columns if c not in ("lat", "lon")]
    df = computed_once(decoded, [*others, F.col("lat").alias("lat_text"), F.col("lon").alias("lon_text")],
                       lat.alias("lat"), lon.alias("lon"), ts.alias("event_time"))
    vid = F.col("vid")
    reason = (F.when(~F.col("is_object"), F.lit("not_json"))
              .when(vid.isNull() | (vid == ""), F.lit("no_vid"))
              .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("bad_position"))
              .when(F.col("event_time").isNull(), F.lit("bad_time")))
    too_long = ((F.length(vid) > max_id_chars)
                | F.coalesce(F.length("rt") > max_id_chars, F.lit(False))
                | F.coalesce(F.length("rtdir") > max_id_chars, F.lit(False))
                | F.coalesce(F.length("weather_condition") > max_condition_chars, F.lit(False)))
    return df.select(
        "*",
        reason.alias("reason"),
        F.when(reason.isNull(), too_long).otherwise(F.lit(False)).alias("too_long"),
    )


def valid_pings(classified: DataFrame) -> DataFrame:
    """Usable pings, with weather defaults applied; re-sent copies stay separate rows."""
    return classified.where(F.col("reason").isNull()).select(
        *[c for c in classified.columns if c not in ("weather_condition", "reason")],
        F.coalesce("weather_condition", F.lit(config.DEFAULT_CONDITION)).alias("weather_condition"),
        F.coalesce("weather_temperature", F.lit(config.DEFAULT_TEMPERATURE)).alias("temperature"),
    )


def reject_rows(classified: DataFrame, keep: tuple[str, ...] = ("seq", "value")) -> DataFrame:
    """Quarantined messages: failed checks, plus usable pings too long for history."""
    return (classified.where(F.col("reason").isNotNull() | F.col("too_long"))
            .select(*keep, F.coalesce("reason", F.lit("too_long")).alias("reason")))
