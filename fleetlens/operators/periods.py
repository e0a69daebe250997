"""Periods of service per vehicle, in a table that late pings can still change.

The table holds each day's periods by themselves, cut at midnight; reading
joins them. A batch thus reads and writes only the days its pings fall on.
Each day is kept in two copies: a batch merges its pings with the newest copy
that an earlier batch wrote, and replaces the other one. A batch that is run
again after a failure finds what it found before and counts no ping twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.plans.jobs import stage
from fleetlens.sources.tables import is_stored

PERIOD_COLUMNS = ("vid", "started_at", "ended_at", "pings")


def join_periods(pieces: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Pieces of the same ``keys`` at most ``gap_seconds`` apart as one period, with their pings added up."""
    in_order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    until = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("started_at") - F.unix_micros("_until")
    opens = F.when(pause > gap_seconds * 1_000_000, 1).otherwise(0)
    numbered = (pieces.withColumn("_until", until).withColumn("_opens", opens)
                .withColumn("_period", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy(*keys, "_period")
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("pings").alias("pings"))
            .drop("_period"))


def _newest_copies(stored: DataFrame) -> DataFrame:
    return stored.groupBy("event_date").agg(F.max_by("copy", "batch_id").alias("copy"))


def add_pings(pings: DataFrame, location: str, batch_id: int, gap_seconds: int) -> None:
    """Merge one batch's valid pings (``vid, event_time``) into the periods stored at ``location``.

    Pings of the same vehicle and minute are counted before anything is put
    in order, so a vehicle has at most 1,440 rows a day, however much it sends.
    """
    spark = pings.sparkSession
    new = stage(pings.groupBy("vid", F.col("event_time").alias("started_at")).agg(F.count("*").alias("pings"))
                .select("vid", "started_at", F.col("started_at").alias("ended_at"), "pings",
                        F.to_date("started_at").alias("event_date")), "service-pings")
    # One row for each date reaches the driver.
    dates = [r[0] for r in new.select("event_date").distinct().collect()]
    if not dates:
        return
    keys = ["vid", "event_date"]
    if is_stored(spark, location):
        stored = spark.read.parquet(location).where(F.col("event_date").isin(dates) & (F.col("batch_id") < batch_id))
        newest = _newest_copies(stored)
        known = stored.join(newest, ["event_date", "copy"]).select(new.columns)
        periods = (join_periods(new.unionByName(known), keys, gap_seconds).join(newest, "event_date", "left")
                   .withColumn("copy", F.lit(1) - F.coalesce("copy", F.lit(1))))
    else:
        periods = join_periods(new, keys, gap_seconds).withColumn("copy", F.lit(0))
    periods = stage(periods.withColumn("batch_id", F.lit(int(batch_id))), "service-periods")
    (periods.write.partitionBy("event_date", "copy").option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").parquet(location))


def read_periods(spark: SparkSession, location: str, gap_seconds: int) -> DataFrame:
    """The stored periods as they stand now, joined across midnight. No table yet means no periods."""
    if not is_stored(spark, location):
        return spark.createDataFrame([], "vid string, started_at timestamp, ended_at timestamp, pings long")
    stored = spark.read.parquet(location)
    pieces = stored.join(_newest_copies(stored), ["event_date", "copy"])
    return join_periods(pieces, ["vid"], gap_seconds).select(*PERIOD_COLUMNS)
