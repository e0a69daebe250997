"""Landed polls and landed weather to stored history, as one stream in which weather may come late.

A poll's rows are written in the micro-batch of their poll, with the weather
known by then. An observation that comes later can also change which others
the ten-minute refresh keeps, so all rows polled since its time are compared
with the weather as it now stands, and stored parts with a difference are
rewritten. Weather reaches neither validation nor speed, so nothing else
changes. Under ``root`` lie, by batch, the seen polls, the observations, the
rejects, each vehicle's last fix, and the history by event date. A batch that
is run again reads what earlier batches wrote and replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens import config, schemas
from fleetlens.operators import history as H
from fleetlens.operators.motion import next_state, vehicle_motion
from fleetlens.operators.producer import build_messages, route_filter
from fleetlens.operators.sequence_ordinal import with_ordinal
from fleetlens.operators.validate import classify_pings, reject_rows, valid_pings
from fleetlens.operators.weather import attach_weather, refresh_thinning
from fleetlens.plans.jobs import compact_state, read_state, stage, write_state
from fleetlens.sources import feeds
from fleetlens.sources.tables import is_stored
from fleetlens.sources.topic import decode_pings
from fleetlens.streaming.jobs import Trigger, _batch_sink, _replace_batch, new_polls

STORED = ["poll_id", "pos", "polled_at", *schemas.HISTORY_COLUMNS[1:], "event_date"]


def _write_parts(rows: DataFrame, path: str) -> None:
    """Replace the parts (event date and batch) that ``rows`` fall into."""
    (rows.write.partitionBy("event_date", "batch_id").option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").parquet(path))


def _with_weather(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """History rows with the weather in effect at their poll; what they had before is in ``_was``."""
    was = F.struct("weather_condition", "temperature")
    plain = rows.withColumn("_was", was).drop("weather_condition", "temperature")
    return attach_weather(plain, kept).withColumnRenamed("condition", "weather_condition")


def _correct_weather(path: str, since, kept: DataFrame, batch_id: int) -> None:
    """Bring rows of earlier batches polled from ``since`` on up to the weather as it stands now."""
    stored = kept.sparkSession.read.parquet(path).where(F.col("batch_id") < batch_id)
    now = F.struct("weather_condition", "temperature")
    parts = stage(_with_weather(stored.where(F.col("polled_at") >= F.lit(since)), kept)
                  .where(~now.eqNullSafe(F.col("_was"))).select("event_date", "batch_id").distinct(), "late-weather")
    if not parts.isEmpty():
        whole = stored.join(parts, ["event_date", "batch_id"], "left_semi")
        _write_parts(stage(_with_weather(whole, kept).select(*STORED, "batch_id"), "corrected"), path)


def landed_feed(polls: DataFrame, weather: DataFrame, root: str, checkpoint: str, trigger: Trigger = Trigger(),
                routes=config.POLLED_ROUTES, chunk_rows: int = config.SEQUENCE_CHUNK_ROWS,
                compact_every: int = 20) -> StreamingQuery:
    """History rows from both landed feeds as they arrive; ``read_landed_history`` gives the result.

    Polls come in order of their time; weather may come in any order. A
    response that landed twice adds nothing.
    """
    landed = polls.unionByName(weather, allowMissingColumns=True)
    history, observed, state_at = f"{root}/history", f"{root}/weather", f"{root}/state"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = stage(batch, "landed")
        new = stage(feeds.weather_observations(batch.where("fetched_at is not null").select(*weather.columns)), "observations")
        _replace_batch(new, observed, batch_id)
        known = new
        if is_stored(spark, observed):
            known = spark.read.parquet(observed).where(F.col("batch_id") <= batch_id).dropDuplicates(["fetched_at"])
        kept = stage(refresh_thinning(known), "kept-weather")
        since = new.agg(F.min("fetched_at")).first()[0]
        if since is not None and is_stored(spark, history):
            _correct_weather(history, since, kept, batch_id)

        fresh = new_polls(batch.where("poll_id is not null").select(*polls.columns), f"{root}/polls", batch_id)
        elements = route_filter(feeds.flatten_vehicles(fresh, keep_element=True, dedupe=False), routes)
        no_weather = elements.selectExpr("*", "string(null) condition", "double(null) temperature", "double(null) wind_speed")
        messages = build_messages(no_weather).withColumnRenamed("timestamp_produced", "polled_at")
        ordered = with_ordinal(messages, [], [F.col("polled_at"), F.col("poll_id"), F.col("pos")],
                               F.floor(F.unix_seconds("polled_at") / F.lit(60)), alias="seq")
        pings = stage(classify_pings(decode_pings(ordered, keep=("seq", "poll_id", "pos", "polled_at"))), "landed-pings")
        _replace_batch(reject_rows(pings, keep=("poll_id", "pos", "value")), f"{root}/rejects", batch_id)
        valid = valid_pings(pings)
        state = read_state(spark, state_at, batch_id)
        if state is not None:
            state = state.join(valid.select("vid").distinct(), "vid", "left_semi")
        moved = vehicle_motion(valid, chunk_rows, state=state).where(~F.col("too_long"))
        rows = H.with_event_date(moved.select("poll_id", "pos", "polled_at", *H.history_projection(moved)[1:]))
        _write_parts(_with_weather(rows, kept).select(*STORED, F.lit(int(batch_id)).alias("batch_id")), history)
        write_state(next_state(valid, state), state_at, batch_id, "delta")
        if compact_every and batch_id > 0 and batch_id % int(compact_every) == 0:
            compact_state(spark, state_at, batch_id)

    return _batch_sink(landed, checkpoint, trigger, write)


def read_landed_history(spark: SparkSession, root: str) -> DataFrame:
    """The history that ``landed_feed`` stored, as it stands now.

    Rows whose weather text is over the history's limit are left out, but stay
    stored, since later weather can still replace that text.
    """
    columns = {"poll_id": "long", "pos": "int"} | {
        c: schemas.BUS_HISTORY[c].dataType.simpleString() for c in schemas.HISTORY_COLUMNS[1:]}
    if not is_stored(spark, f"{root}/history"):
        return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in columns.items()))
    rows = spark.read.parquet(f"{root}/history").where(F.length("weather_condition") <= config.MAX_CONDITION_CHARS)
    return rows.select(*[F.col(c).cast(t) for c, t in columns.items()])
