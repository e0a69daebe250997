"""Each vehicle's previous fix, its speed, and the downtown flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import config
from fleetlens.functions import geofence, half_even_hundredths, planar_distance_m, seconds_between
from fleetlens.operators.sequence import floor_div, with_previous

# Order value of a fix restored from saved state: before every topic message.
STATE_ORDER = -(1 << 63)

FIX_CARRY = ["lat", "lon", "event_time", "rt"]


def state_fixes(state: DataFrame) -> DataFrame:
    """Saved per-vehicle state as fixes that precede every message of the topic."""
    return state.select(
        F.lit(STATE_ORDER).cast("long").alias("seq"),
        F.col("vid"),
        F.col("lat"),
        F.col("lon"),
        F.timestamp_seconds("epoch_s").alias("event_time"),
        F.lit(None).cast("string").alias("rt"),
        F.lit(True).alias("_from_state_row"),
    )


def with_previous_fix(valid: DataFrame, chunk_rows: int = config.SEQUENCE_CHUNK_ROWS,
                      state: DataFrame | None = None, order: str = "seq",
                      chunk: Column | None = None) -> DataFrame:
    """Add the vehicle's previous valid ping in topic order.

    Adds ``prev_seq``, ``prev_lat``, ``prev_lon``, ``prev_event_time`` and
    ``prev_rt`` (all null for a vehicle's first ping) and ``from_state``.
    Order is ``order`` (the topic position), never the event time, so a late
    ping becomes the previous fix of the next one. With ``state`` (rows of
    ``vid, lat, lon, epoch_s``), a vehicle's first ping is measured from its
    saved fix, as a restarted job continues where the last run stopped.
    """
    df = valid
    if state is not None:
        fixes = state_fixes(state)
        if order != "seq":
            fixes = fixes.withColumnRenamed("seq", order)
        df = (valid.withColumn("_from_state_row", F.lit(False))
              .unionByName(fixes, allowMissingColumns=True))
    if chunk is None:
        chunk = floor_div(F.col(order), chunk_rows)
    df = with_previous(df, "vid", order, FIX_CARRY, chunk)
    prev = F.col("_prev")
    out = df.select(
        *[c for c in df.columns if c not in ("_prev", "_from_state_row")],
        F.when(prev[order] != F.lit(STATE_ORDER), prev[order]).alias("prev_" + order)
        if state is not None else prev[order].alias("prev_" + order),
        prev["lat"].alias("prev_lat"),
        prev["lon"].alias("prev_lon"),
        prev["event_time"].alias("prev_event_time"),
        prev["rt"].alias("prev_rt"),
        (F.coalesce(prev[order] == F.lit(STATE_ORDER), F.lit(False)) if state is not None
         else F.lit(False)).alias("from_state"),
        *([F.col("_from_state_row")] if state is not None else []),
    )
    if state is not None:
        out = out.where(~F.col("_from_state_row")).drop("_from_state_row")
    return out


def speed_columns(lat: str = "lat", lon: str = "lon", ts: str = "event_time") -> list[Column]:
    """``dt_s`` and ``speed`` from a row's fix and its ``prev_*`` fix.

    Speed is flat-earth distance over elapsed event time, in km/h, rounded
    to hundredths; it is 0.0 for a first ping and whenever the time did not
    move forward. It is never null and never capped.
    """
    dt = seconds_between(F.col(ts), F.col("prev_event_time"))
    dist = planar_distance_m(F.col(lat), F.col(lon), F.col("prev_lat"), F.col("prev_lon"))
    raw = dist / dt.cast("double") * F.lit(3.6)
    speed = F.when(dt > 0, half_even_hundredths(raw)).otherwise(F.lit(0.0))
    return [dt.alias("dt_s"), speed.alias("speed")]


def vehicle_motion(valid: DataFrame, chunk_rows: int = config.SEQUENCE_CHUNK_ROWS,
                   state: DataFrame | None = None, fence: config.Fence = config.DOWNTOWN,
                   order: str = "seq", chunk: Column | None = None) -> DataFrame:
    """Valid pings with previous fix, ``dt_s``, ``speed`` and ``inside``."""
    df = with_previous_fix(valid, chunk_rows, state, order, chunk)
    return df.select("*", *speed_columns(),
                     geofence(F.col("lat"), F.col("lon"), fence).alias("inside"))


def latest_fixes(df: DataFrame, order: str = "seq") -> DataFrame:
    """Per vehicle, the row with the largest ``order``, all its columns kept.

    ``max_by`` aggregates partially before the shuffle, so a vehicle with a
    large share of the rows does not gather them in one task.
    """
    cols = [c for c in df.columns if c != "vid"]
    return (df.groupBy("vid")
            .agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
            .select("vid", "_last.*"))


def next_state(valid: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Per-vehicle state after the pings: the last valid fix by seq, else the old row."""
    fixes = valid.select("seq", "vid", "lat", "lon",
                         F.unix_seconds("event_time").alias("epoch_s"))
    if state is not None:
        fixes = fixes.unionByName(state.select(F.lit(STATE_ORDER).cast("long").alias("seq"),
                                               "vid", "lat", "lon", "epoch_s"))
    return latest_fixes(fixes).select("vid", "lat", "lon", "epoch_s")
