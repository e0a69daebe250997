"""Streaming queries run over a landed table until it is drained, then read back.

Each function streams a table's files (``maxFilesPerTrigger`` at a time),
writes through the streaming job to a new folder with its checkpoint, waits
until everything that has landed is processed, and returns the job's output
read as a batch table. Restarting the same job with the same checkpoint
continues from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens import config
from fleetlens.operators import live as L
from fleetlens.operators.periods import read_periods
from fleetlens.plans.feed import kept_weather
from fleetlens.plans.jobs import ProcessOutputs
from fleetlens.session import new_location
from fleetlens.sources.tables import read_stream_table
from fleetlens.streaming import jobs as S
from fleetlens.streaming.landed import landed_feed, read_landed_history

LIVE_AS_OF = "2024-03-06 00:00:00"


def _source(spark: SparkSession, tables: str, name: str, files_per_batch: int | None) -> DataFrame:
    return read_stream_table(spark, tables, name, files_per_batch)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _paths(spark: SparkSession, name: str, location: str | None) -> tuple[str, str]:
    root = location or new_location(spark, name)
    return f"{root}/out", f"{root}/checkpoint"


def stream_vehicle_flatten(spark: SparkSession, tables: str, location: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Vehicle elements flattened continuously as poll responses land."""
    out, ckpt = _paths(spark, "stream-flatten", location)
    _run(S.flatten_vehicles(_source(spark, tables, "vehicle_responses", files_per_batch), out, ckpt))
    return spark.read.parquet(out)


def stream_poll_counts(spark: SparkSession, tables: str, location: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Records per poll reported continuously as polls land."""
    out, ckpt = _paths(spark, "stream-poll-counts", location)
    _run(S.count_polls(_source(spark, tables, "vehicle_responses", files_per_batch), out, ckpt))
    return spark.read.parquet(out)


def stream_rejects(spark: SparkSession, tables: str, location: str | None = None,
                   files_per_batch: int | None = None) -> DataFrame:
    """Bad topic messages quarantined continuously."""
    out, ckpt = _paths(spark, "stream-rejects", location)
    _run(S.quarantine(_source(spark, tables, "ping_messages", files_per_batch), out, ckpt))
    return spark.read.parquet(out)


def stream_reject_rate(spark: SparkSession, tables: str, location: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Rejects per hour and reason, kept current as the topic streams in."""
    out, ckpt = _paths(spark, "stream-reject-rate", location)
    _run(S.reject_rate(_source(spark, tables, "ping_messages", files_per_batch), out, ckpt))
    return spark.read.parquet(out).select("hour", "reason", "rejects", "messages", "share")


def stream_route_speed(spark: SparkSession, tables: str, location: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Route speed per bucket kept current as history rows arrive."""
    out, ckpt = _paths(spark, "stream-route-speed", location)
    _run(S.route_speed(_source(spark, tables, "bus_history", files_per_batch), out, ckpt))
    return spark.read.parquet(out).select("time", "route_id", "avg_speed")


def stream_vehicle_speed(spark: SparkSession, tables: str, location: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Per-vehicle speed and fence flag on the topic stream, continued from each vehicle's saved fix."""
    out, ckpt = _paths(spark, "stream-speed", location)
    _run(S.vehicle_speed(_source(spark, tables, "ping_messages", files_per_batch), out, ckpt))
    return spark.read.parquet(out).drop("batch_id")


def stream_trip_status(spark: SparkSession, tables: str, location: str | None = None,
                       files_per_batch: int | None = None) -> DataFrame:
    """Where each trip's vehicle is and how late it runs, kept current as both streams land."""
    out, ckpt = _paths(spark, "stream-trip-status", location)
    _run(S.trip_status(_source(spark, tables, "trip_positions", files_per_batch),
                       _source(spark, tables, "stop_calls", files_per_batch), out, ckpt))
    return spark.read.parquet(out).drop("trips")


def stream_silent_vehicles(spark: SparkSession, tables: str, location: str | None = None,
                           files_per_batch: int | None = None) -> DataFrame:
    """Vehicles that fell silent, reported 300 seconds after their last valid ping."""
    out, ckpt = _paths(spark, "stream-silences", location)
    _run(S.silent_vehicles(_source(spark, tables, "ping_messages", files_per_batch), out, ckpt))
    return spark.read.parquet(out).select(*S.SILENCE_COLUMNS)


def stream_service_periods(spark: SparkSession, tables: str, location: str | None = None,
                           files_per_batch: int | None = None,
                           gap_seconds: int = config.SERVICE_GAP_SECONDS) -> DataFrame:
    """Each vehicle's periods of service, kept current and joined up when late pings close a gap."""
    out, ckpt = _paths(spark, "stream-service", location)
    _run(S.service_periods(_source(spark, tables, "ping_messages", files_per_batch), out, ckpt, gap_seconds=gap_seconds))
    return read_periods(spark, out, gap_seconds)


def _processed(spark: SparkSession, tables: str, location: str | None, files_per_batch,
               sinks) -> str:
    root = location or new_location(spark, "stream-process")
    _run(S.process_topic(_source(spark, tables, "ping_messages", files_per_batch),
                         f"{root}/tables", f"{root}/checkpoint", sinks=sinks))
    return f"{root}/tables"


def stream_process_ping_topic(spark: SparkSession, tables: str, location: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """The processing job as a stream; returns the history it wrote."""
    root = _processed(spark, tables, location, files_per_batch, ("rejects", "history", "live"))
    return S.read_history(spark, root)


def stream_live_view(spark: SparkSession, tables: str, as_of=LIVE_AS_OF,
                     location: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """The live view kept current from the topic stream, read at ``as_of``."""
    root = _processed(spark, tables, location, files_per_batch, ("live",))
    return L.visible(L.read_snapshot(spark, ProcessOutputs(root).live), as_of)


def _static_weather(spark: SparkSession, tables: str, root: str) -> DataFrame:
    return kept_weather(spark, tables, location=f"{root}/weather")


def stream_weather_enrich(spark: SparkSession, tables: str, location: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Weather attached to vehicle records as responses stream in."""
    root = location or new_location(spark, "stream-weather")
    weather = _static_weather(spark, tables, root)
    _run(S.weather_enrich(_source(spark, tables, "vehicle_responses", files_per_batch), weather,
                          f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out").drop("batch_id")


def stream_feed_to_topic(spark: SparkSession, tables: str, location: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """The producer as a stream: keyed messages published per micro-batch."""
    root = location or new_location(spark, "stream-producer")
    weather = _static_weather(spark, tables, root)
    _run(S.feed_to_topic(_source(spark, tables, "vehicle_responses", files_per_batch), weather,
                         f"{root}/out", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/out").drop("batch_id")




def stream_landed_feed_to_history(spark: SparkSession, tables: str, location: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """The whole system live: landed polls and weather in, history rows out, corrected when weather comes late."""
    root = location or new_location(spark, "stream-landed")
    _run(landed_feed(_source(spark, tables, "vehicle_responses", files_per_batch),
                     _source(spark, tables, "weather_responses", files_per_batch),
                     f"{root}/tables", f"{root}/checkpoint"))
    return read_landed_history(spark, f"{root}/tables")
