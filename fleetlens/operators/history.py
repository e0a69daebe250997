"""The history table: projecting pings into it, storing it by date, reading ranges back."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import config, schemas
from fleetlens.functions import point_geometry


def ts_lit(value) -> Column | None:
    """A timestamp literal from ISO text (UTC) or a datetime (naive means UTC)."""
    if value is None:
        return None
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp")


def history_projection(motion: DataFrame) -> list[Column]:
    """The eleven inserted columns plus ``id`` from pings with speed and flag."""
    return [
        F.col("seq").alias("id"),
        F.col("vid").alias("vehicle_id"),
        F.col("rt").alias("route_id"),
        F.col("rtdir").alias("direction_id"),
        F.col("event_time").alias("timestamp"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        point_geometry(F.col("lon_text"), F.col("lat_text")).alias("geom"),
        F.coalesce(F.col("speed"), F.lit(0.0)).alias("speed"),
        F.coalesce(F.col("inside"), F.lit(False)).alias("is_delayed"),
        F.coalesce(F.col("weather_condition"), F.lit(config.DEFAULT_CONDITION)).alias("weather_condition"),
        F.coalesce(F.col("temperature"), F.lit(config.DEFAULT_TEMPERATURE)).alias("temperature"),
    ]


def history_rows(motion: DataFrame) -> DataFrame:
    """History rows of the pings that meet the table's limits (``id`` is the topic position)."""
    return motion.where(~F.col("too_long")).select(*history_projection(motion))


def narrowed(history: DataFrame) -> DataFrame:
    """History rows with position, speed and temperature passed through 32-bit floats.

    The original sink declared those four values as single-precision before
    storing them in double columns (41.89 is stored as 41.88999938964844).
    Only for callers who must reproduce such stored values exactly.
    """
    cols = ("latitude", "longitude", "speed", "temperature")
    return history.select(*[F.col(c).cast("float").cast("double").alias(c) if c in cols else F.col(c)
                            for c in history.columns])


def conformed_rows(motion: DataFrame) -> DataFrame:
    """All valid pings projected into history columns; ``ok`` false where limits are broken."""
    return motion.select(*history_projection(motion), (~F.col("too_long")).alias("ok"))


def with_event_date(history: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC date of ``timestamp``, the table's partition column."""
    return history.withColumn("event_date", F.to_date("timestamp"))


def in_range(history: DataFrame, start=None, end=None, ts_col: str = "timestamp") -> DataFrame:
    """Rows with ``start <= timestamp <= end``; a missing bound is open.

    When the frame has ``event_date`` the same bounds are applied to it, so a
    date-partitioned table is pruned to the dates the range touches.
    """
    cond = F.lit(True)
    s, e = ts_lit(start), ts_lit(end)
    if s is not None:
        cond = cond & (F.col(ts_col) >= s)
    if e is not None:
        cond = cond & (F.col(ts_col) <= e)
    if "event_date" in history.columns:
        if s is not None:
            cond = cond & (F.col("event_date") >= F.to_date(s))
        if e is not None:
            cond = cond & (F.col("event_date") <= F.to_date(e))
    return history.where(cond)


def write_by_date(history: DataFrame, path: str, mode: str = "append") -> None:
    """Store history rows partitioned by event date.

    ``mode="overwrite"`` replaces only the dates present in ``history``
    (dynamic partition overwrite), never the whole table. Rows are gathered
    by date first, so a date gets few files; large dates are split.
    """
    df = history if "event_date" in history.columns else with_event_date(history)
    writer = (df.hint("rebalance", "event_date").write.partitionBy("event_date")
              .option("partitionOverwriteMode", "dynamic"))
    writer.mode(mode).parquet(path)


def write_batch(history: DataFrame, path: str, batch_id: int) -> None:
    """Store one batch's history rows under (event date, batch), replacing an earlier attempt.

    A re-run of the same batch overwrites exactly the partitions its first
    attempt wrote, so every id is stored once without reading the table.
    Readers of the table see ``batch_id`` as an extra partition column.
    """
    df = history if "event_date" in history.columns else with_event_date(history)
    (df.hint("rebalance", "event_date").withColumn("batch_id", F.lit(int(batch_id)))
     .write.partitionBy("event_date", "batch_id")
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path))


def read_by_date(spark: SparkSession, path: str) -> DataFrame:
    """Read a date-partitioned history table with its declared schema."""
    return spark.read.schema(schemas.BUS_HISTORY_BY_DATE).parquet(path)


def scan_range(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """History rows in a time range from a date-partitioned table, pruned by date."""
    return in_range(read_by_date(spark, path), start, end).select(*schemas.HISTORY_COLUMNS)


def _interleave(x: Column, y: Column, bits: int) -> Column:
    """Morton code of two non-negative integers below ``2**bits``."""
    code = F.lit(0).cast("long")
    for i in range(bits):
        code = (code
                .bitwiseOR(F.shiftleft(F.shiftright(x, i).bitwiseAND(1), 2 * i))
                .bitwiseOR(F.shiftleft(F.shiftright(y, i).bitwiseAND(1), 2 * i + 1)))
    return code


def location_key(lat: Column, lon: Column, bits: int = 20) -> Column:
    """A Z-order key of a position: nearby points get nearby keys; null when unknown."""
    scale = (1 << bits) - 1
    y = F.floor((F.greatest(F.least(lat, F.lit(90.0)), F.lit(-90.0)) + 90.0) / 180.0 * scale)
    x = F.floor((F.greatest(F.least(lon, F.lit(180.0)), F.lit(-180.0)) + 180.0) / 360.0 * scale)
    return _interleave(x.cast("long"), y.cast("long"), bits)


def write_clustered(history: DataFrame, path: str, rows_per_file: int = 2_000_000,
                    rows_per_group: int | None = None) -> None:
    """Store history by event date, each date's files cut along a Z-order of position.

    The number of files, and of tasks that write them, follows the number of rows.

    Files and their row groups then cover small areas, so their min/max
    statistics on latitude and longitude let a box query skip the rest.
    """
    df = with_event_date(history).withColumn("_zkey", location_key(F.col("latitude"),
                                                                   F.col("longitude")))
    files = max(1, -(-history.count() // int(rows_per_file)))
    df = (df.repartitionByRange(files, "event_date", "_zkey")
          .sortWithinPartitions("event_date", "_zkey")
          .drop("_zkey"))
    writer = df.write.partitionBy("event_date").mode("append")
    if rows_per_group:
        writer = writer.option("parquet.block.size", str(int(rows_per_group)))
    writer.parquet(path)


def in_box(history: DataFrame, lat_min: float, lat_max: float, lon_min: float,
           lon_max: float) -> DataFrame:
    """Rows whose stored position lies in the box, edges included; nulls never match."""
    return history.where(F.col("latitude").between(F.lit(lat_min), F.lit(lat_max))
                         & F.col("longitude").between(F.lit(lon_min), F.lit(lon_max)))
