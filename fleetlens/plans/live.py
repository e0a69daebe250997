"""Queries of the live fleet view: built from the topic, read, merged and exported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import config, schemas
from fleetlens.operators import live as L
from fleetlens.operators.history import ts_lit
from fleetlens.plans.topic import motion
from fleetlens.session import new_location
from fleetlens.sources.tables import read_table

VIEW_AS_OF = "2024-03-05 12:00:00"
SNAPSHOT_AS_OF = "2024-03-04 00:00:00"
UPSERT_AS_OF = "2024-03-04 00:04:00"


def live_view_as_of(spark: SparkSession, tables: str, as_of=VIEW_AS_OF) -> DataFrame:
    """The live view at ``as_of``: each vehicle's last arrival, if written under 300 s before."""
    return L.live_rows(motion(spark, tables), as_of)


def live_view_export(spark: SparkSession, tables: str, as_of=VIEW_AS_OF,
                     location: str | None = None) -> DataFrame:
    """The live view as key-value entries with a time to live, stored and read back."""
    out = L.export_fields(L.live_rows(motion(spark, tables), as_of), as_of)
    location = location or new_location(spark, "live-export")
    out.write.parquet(location)
    return spark.read.parquet(location)


def live_snapshot_read(spark: SparkSession, tables: str, as_of=SNAPSHOT_AS_OF) -> DataFrame:
    """The stored live view at ``as_of``, expired rows hidden, with vehicle id and age."""
    view = L.visible(read_table(spark, tables, "live_snapshot"), as_of)
    left_us = F.unix_micros("expires_at") - F.unix_micros(ts_lit(as_of))
    return view.select(
        *schemas.LIVE_COLUMNS,
        F.regexp_replace("key", "^" + config.LIVE_KEY_PREFIX, "").alias("vid"),
        (F.lit(float(config.LIVE_TTL_SECONDS)) - left_us / F.lit(1e6)).alias("age_s"),
    ).select("key", "vid", "route", "dest", "velocity", "risk", "last_updated", "expires_at", "age_s")


def live_snapshot_upsert(spark: SparkSession, tables: str, as_of=UPSERT_AS_OF,
                         location: str | None = None) -> DataFrame:
    """Merge the topic's latest ping per vehicle into the stored view, drop expired rows.

    The merged view is written as the next snapshot after the stored one and
    read back.
    """
    new = L.live_rows(motion(spark, tables), as_of, prune=False)
    merged = L.merge_by_key(read_table(spark, tables, "live_snapshot"), new, as_of)
    location = location or new_location(spark, "live-view")
    L.write_snapshot(merged, location, 1)
    return L.read_snapshot(spark, location)
