"""Queries over the stored history: the dashboard queries and history maintenance.

Time ranges are inclusive on both ends and default to the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import config, schemas
from fleetlens.functions import epoch_floor, point_geometry_coordinates
from fleetlens.operators import history as H
from fleetlens.operators.changes import speed_changes
from fleetlens.operators.sequence_ordinal import with_ordinal
from fleetlens.operators.summaries import add_speeds, speed_percentiles
from fleetlens.operators.tracks import simplified
from fleetlens.session import new_location
from fleetlens.sources.tables import is_stored, read_table

DEFAULT_AS_OF = "2024-03-04 00:00:00"


def history(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    return H.in_range(read_table(spark, tables, "bus_history"), start, end)


def avg_speed_per_route(spark: SparkSession, tables: str, start=None, end=None,
                        bucket_seconds: int = config.BUCKET_SECONDS) -> DataFrame:
    """Mean stored speed per epoch-aligned bucket and route, ordered by bucket."""
    return route_speed_buckets(history(spark, tables, start, end), bucket_seconds).orderBy("time")


def route_speed_buckets(rows: DataFrame, bucket_seconds: int = config.BUCKET_SECONDS) -> DataFrame:
    """Unweighted mean of ``speed`` per bucket of ``timestamp`` and ``route_id``."""
    return (rows.groupBy(epoch_floor(F.col("timestamp"), bucket_seconds).alias("time"), "route_id")
            .agg(F.avg("speed").alias("avg_speed")))


def live_bus_map(spark: SparkSession, tables: str, start=None, end=None, as_of=DEFAULT_AS_OF,
                 lookback_seconds: int = config.LIVE_MAP_LOOKBACK_SECONDS) -> DataFrame:
    """Every stored ping newer than ``as_of`` minus the look-back, newest first."""
    floor = H.ts_lit(as_of) - F.make_dt_interval(secs=F.lit(lookback_seconds))
    rows = history(spark, tables, start, end).where(F.col("timestamp") > floor)
    return (rows.select(F.col("timestamp").alias("time"), "vehicle_id", "route_id", "latitude",
                        "longitude", "speed", "weather_condition")
            .orderBy(F.desc("time")))


def bus_geometries(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Point geometry, time and vehicle of every stored ping in the range."""
    return history(spark, tables, start, end).select("timestamp", "geom", "vehicle_id")


def history_range_scan(spark: SparkSession, tables: str, start=None, end=None,
                       location: str | None = None) -> DataFrame:
    """The history in a time range, read from the date-partitioned table.

    ``location`` names the stored table; when nothing is stored there yet the
    archive is stored by event date first. The range read names its dates, so
    only those partitions are listed and read. Without a location, only the
    rows of the range are stored.
    """
    if not is_stored(spark, location):
        archive = read_table(spark, tables, "bus_history")
        if location is None:
            location, archive = new_location(spark, "history-by-date"), H.in_range(archive, start, end)
        H.write_by_date(archive, location)
    return H.scan_range(spark, location, start, end)


def history_write_partitioned(spark: SparkSession, tables: str,
                              location: str | None = None) -> DataFrame:
    """Store the history partitioned by event date and read it back unchanged.

    The write replaces only the dates present in the archive, so writing
    into an existing table keeps its other dates.
    """
    location = location or new_location(spark, "history-by-date")
    H.write_by_date(read_table(spark, tables, "bus_history"), location, mode="overwrite")
    return H.read_by_date(spark, location).select(*schemas.HISTORY_COLUMNS, "event_date")


def history_bbox_lookup(spark: SparkSession, tables: str, start=None, end=None,
                        lat_min: float = config.DOWNTOWN.lat_min,
                        lat_max: float = config.DOWNTOWN.lat_max,
                        lon_min: float = config.DOWNTOWN.lon_min,
                        lon_max: float = config.DOWNTOWN.lon_max,
                        location: str | None = None) -> DataFrame:
    """Stored pings in a latitude/longitude box and time range, from a location-clustered layout.

    ``location`` names the clustered table; when nothing is stored there yet
    (or no location is given) the archive is written in that layout first.
    """
    if not is_stored(spark, location):
        location = location or new_location(spark, "history-clustered")
        H.write_clustered(read_table(spark, tables, "bus_history"), location)
    rows = H.in_range(H.read_by_date(spark, location), start, end)
    return H.in_box(rows, lat_min, lat_max, lon_min, lon_max).select(*schemas.HISTORY_COLUMNS)


def history_dedup(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """Collapse rows equal in every column but ``id``; keep the smallest id and count copies.

    Copies combine map-side before the shuffle, so a row stored many times
    does not load one task. The result is stored and read back.
    """
    rows = read_table(spark, tables, "bus_history")
    others = [c for c in schemas.HISTORY_COLUMNS if c != "id"]
    deduped = (rows.groupBy(*others)
               .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
               .select(*schemas.HISTORY_COLUMNS, "copies"))
    location = location or new_location(spark, "history-dedup")
    H.write_by_date(deduped, location)
    return (spark.read.parquet(location)
            .select(*[F.col(c).cast(schemas.BUS_HISTORY[c].dataType) for c in schemas.HISTORY_COLUMNS],
                    "copies"))


def last_known_positions(spark: SparkSession, tables: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each vehicle's latest stored position at or before ``as_of``."""
    at = H.ts_lit(as_of)
    rows = read_table(spark, tables, "bus_history").where(F.col("timestamp") <= at)
    last = (rows.groupBy("vehicle_id")
            .agg(F.max_by(F.struct("id", "timestamp", "route_id", "latitude", "longitude", "speed"),
                          F.struct("timestamp", "id")).alias("_r")))
    age_us = F.unix_micros(at) - F.unix_micros("_r.timestamp")
    return last.select("vehicle_id", "_r.id", "_r.timestamp", "_r.route_id", "_r.latitude",
                       "_r.longitude", "_r.speed",
                       F.floor(age_us / F.lit(1_000_000)).cast("long").alias("age_s"))


def vehicle_tracks(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Every vehicle's points in the range numbered by time, then id, for map replay.

    Rows without a time come after the timed ones.

    Numbering runs per (vehicle, hour) and is shifted by the vehicle's count
    in earlier hours, so a vehicle with a large share of rows is split across
    tasks instead of numbered in one.
    """
    rows = history(spark, tables, start, end).select(
        "vehicle_id", "id", "timestamp", "latitude", "longitude", "speed", "route_id")
    numbered = with_ordinal(rows, ["vehicle_id"],
                            [F.col("timestamp").asc_nulls_last(), F.col("id").asc_nulls_last()],
                            F.floor(F.unix_seconds("timestamp") / F.lit(3600)), alias="point_no")
    return numbered.select("vehicle_id", F.col("point_no").cast("long").alias("point_no"), "id",
                           "timestamp", "latitude", "longitude", "speed", "route_id")


def route_speed_by_weather(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Mean stored speed, pings and vehicles per route and weather condition."""
    return (history(spark, tables, start, end)
            .groupBy("route_id", "weather_condition")
            .agg(F.count(F.lit(1)).alias("pings"),
                 F.countDistinct("vehicle_id").alias("vehicles"),
                 F.avg("speed").alias("avg_speed")))


def fence_share_per_route(spark: SparkSession, tables: str, start=None, end=None,
                          bucket_seconds: int = config.BUCKET_SECONDS) -> DataFrame:
    """Share of stored pings inside the rectangle per bucket and route."""
    out = (history(spark, tables, start, end)
           .groupBy(epoch_floor(F.col("timestamp"), bucket_seconds).alias("time"), "route_id")
           .agg(F.count(F.lit(1)).alias("pings"),
                F.count(F.when(F.col("is_delayed"), 1)).alias("inside")))
    return out.withColumn("share", F.col("inside") / F.col("pings"))


def vehicles_per_route_bucket(spark: SparkSession, tables: str, start=None, end=None,
                              bucket_seconds: int = config.BUCKET_SECONDS) -> DataFrame:
    """Exact distinct vehicles and pings per bucket and route."""
    return (history(spark, tables, start, end)
            .groupBy(epoch_floor(F.col("timestamp"), bucket_seconds).alias("time"), "route_id")
            .agg(F.countDistinct("vehicle_id").alias("vehicles"),
                 F.count(F.lit(1)).alias("pings")))


def geom_consistency(spark: SparkSession, tables: str, tolerance: float = 1e-5) -> DataFrame:
    """Whether each stored point geometry agrees with the stored coordinates."""
    rows = read_table(spark, tables, "bus_history")
    lon, lat = point_geometry_coordinates(F.col("geom"))
    out = rows.select("id", "latitude", "longitude", lon.alias("geom_lon"), lat.alias("geom_lat"))
    agrees = F.coalesce(
        (F.abs(F.col("geom_lon") - F.col("longitude")) <= F.lit(tolerance))
        & (F.abs(F.col("geom_lat") - F.col("latitude")) <= F.lit(tolerance)), F.lit(False))
    return out.select("id", "geom_lon", "geom_lat", agrees.alias("agrees"))


def approx_vehicles_per_route(spark: SparkSession, tables: str, start=None, end=None,
                              rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles (HyperLogLog++) and exact pings per hour and route."""
    return (history(spark, tables, start, end)
            .groupBy(epoch_floor(F.col("timestamp"), 3600).alias("hour"), "route_id")
            .agg(F.approx_count_distinct("vehicle_id", rsd).cast("double").alias("approx_vehicles"),
                 F.count(F.lit(1)).alias("pings")))


def approx_fence_vehicles(spark: SparkSession, tables: str, start=None, end=None,
                          rsd: float = 0.01) -> DataFrame:
    """Estimated distinct vehicles inside the rectangle, and exact pings, per hour."""
    return (history(spark, tables, start, end).where(F.col("is_delayed"))
            .groupBy(epoch_floor(F.col("timestamp"), 3600).alias("hour"))
            .agg(F.approx_count_distinct("vehicle_id", rsd).cast("double").alias("approx_vehicles"),
                 F.count(F.lit(1)).alias("pings")))


def approx_speed_quantiles(spark: SparkSession, tables: str, start=None, end=None,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of stored speed per route.

    ``percentile_approx`` keeps a bounded-size summary per group and merges
    the summaries map-side; rank error is at most ``n / accuracy``.
    """
    rows = history(spark, tables, start, end).where(F.col("speed").isNotNull())
    q = F.percentile_approx("speed", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("route_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("route_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def route_speed_by_hour_of_day(spark: SparkSession, tables: str, start=None, end=None) -> DataFrame:
    """Each route's speed profile over the day: pings, mean speed and share inside the
    rectangle per UTC hour of day (0-23), pooled over all days in the range."""
    rows = history(spark, tables, start, end).where(F.col("timestamp").isNotNull())
    hour = F.hour(F.from_utc_timestamp("timestamp", "UTC"))
    return (rows.groupBy("route_id", hour.alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("pings"),
                 F.avg("speed").alias("avg_speed"),
                 (F.count(F.when(F.col("is_delayed"), 1)) / F.count(F.lit(1))).alias("inside_share")))


def speed_summary_store(spark: SparkSession, tables: str, start=None, end=None,
                        location: str | None = None) -> DataFrame:
    """Speed percentiles per route for any range of whole hours, read from small stored summaries."""
    location = location or new_location(spark, "speed-summaries")
    add_speeds(read_table(spark, tables, "bus_history"), location)
    return speed_percentiles(spark, location, start, end)


def route_speed_changes(spark: SparkSession, tables: str, start=None, end=None, shortest: int = 12,
                        price: float = 60.0) -> DataFrame:
    """When each route's speed changed for good, such as by roadworks or a new lane, and by how much."""
    return speed_changes(route_speed_buckets(history(spark, tables, start, end)), shortest, price)


def simplified_tracks(spark: SparkSession, tables: str, start=None, end=None, metres: float = 25.0) -> DataFrame:
    """Track lines light enough to draw: the few points that keep the line within ``metres`` of every position."""
    return simplified(history(spark, tables, start, end), metres)
