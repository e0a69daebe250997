"""Queries over the ping topic: decoding, validation, motion and feed-quality reports.

Every function takes a Spark session and the folder holding the tables, and
returns a lazy DataFrame over the whole topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens import config
from fleetlens.functions import (epoch_floor, geofence, planar_distance_m, point_geometry,
                                 point_geometry_coordinates)
from fleetlens.operators.history import history_rows
from fleetlens.operators.motion import latest_fixes, vehicle_motion, with_previous_fix
from fleetlens.operators.sequence import floor_div
from fleetlens.operators.sequence_ordinal import with_running_total
from fleetlens.operators.validate import VALID_COLUMNS, classify_pings, reject_rows, valid_pings
from fleetlens.session import new_location, temporary_location
from fleetlens.sources.tables import read_table
from fleetlens.sources.topic import JSON_OPTIONS, decode_pings


def messages(spark: SparkSession, tables: str, for_parsing: bool = False) -> DataFrame:
    """The topic; spread over all cores first when its messages are about to be parsed."""
    return read_table(spark, tables, "ping_messages", spread_rows=for_parsing)


def classified(spark: SparkSession, tables: str) -> DataFrame:
    return classify_pings(decode_pings(messages(spark, tables, for_parsing=True),
                                       keep=("seq", "key", "broker_ts")))


def valid(spark: SparkSession, tables: str) -> DataFrame:
    return valid_pings(classified(spark, tables))


def fixes(spark: SparkSession, tables: str) -> DataFrame:
    """The valid pings without their texts, to be put in order per vehicle."""
    return valid(spark, tables).drop("value", "broker_ts")


def motion(spark: SparkSession, tables: str,
           chunk_rows: int = config.SEQUENCE_CHUNK_ROWS) -> DataFrame:
    return vehicle_motion(fixes(spark, tables), chunk_rows)


def previous(spark: SparkSession, tables: str,
             chunk_rows: int = config.SEQUENCE_CHUNK_ROWS) -> DataFrame:
    return with_previous_fix(fixes(spark, tables), chunk_rows)


def ping_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Every message with its JSON value turned into typed fields; non-objects flagged."""
    return decode_pings(messages(spark, tables, for_parsing=True)).select(
        "seq", "key", "is_object", "vid", "tmstmp", "lat", "lon", "rt", "rtdir", "des",
        "prdctdn", "weather_condition", "weather_temperature", "weather_wind_speed",
        "timestamp_produced")


def ping_validate(spark: SparkSession, tables: str) -> DataFrame:
    """The usable pings: an object with a vehicle id, finite coordinates and a minute time."""
    return valid(spark, tables).select(*VALID_COLUMNS)


def ping_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Every message that is not a usable ping, or is too long for history, with its first reason.

    The rejects are written to a quarantine table and read back from it.
    """
    path = new_location(spark, "ping-quarantine")
    rejects = reject_rows(classified(spark, tables))
    rejects.write.parquet(path)
    return spark.read.schema(rejects.schema).parquet(path)


def ping_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """One row per distinct value text: its first message and how many carry it.

    Copies of a text are combined map-side before the shuffle, so one text
    re-sent a great many times does not load one task.
    """
    m = messages(spark, tables)
    return (m.groupBy("value")
            .agg(F.min(F.struct("seq", "key", "broker_ts")).alias("_first"),
                 F.count(F.lit(1)).alias("copies"))
            .select("_first.seq", "_first.key", "_first.broker_ts", "copies"))


def previous_fix(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid ping with the vehicle's previous valid ping in topic order."""
    return previous(spark, tables).select(
        "seq", "vid", "prev_seq", "prev_lat", "prev_lon", "prev_event_time")


def vehicle_speed(spark: SparkSession, tables: str) -> DataFrame:
    """Speed of each valid ping from the vehicle's previous valid ping."""
    return motion(spark, tables).select("seq", "vid", "rt", "event_time", "dt_s", "speed", "inside")


def geofence_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Each valid ping flagged when inside the downtown rectangle; nothing is filtered."""
    return valid(spark, tables).select(
        "seq", "vid", "lat", "lon", geofence(F.col("lat"), F.col("lon")).alias("inside"))


def point_geometry_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Point text of each valid ping from the raw coordinate text, longitude first."""
    v = valid(spark, tables).select(
        "seq", point_geometry(F.col("lon_text"), F.col("lat_text")).alias("geom"))
    lon, lat = point_geometry_coordinates(F.col("geom"))
    return v.select("seq", "geom", lon.alias("geom_lon"), lat.alias("geom_lat"))


def latest_per_vehicle(spark: SparkSession, tables: str) -> DataFrame:
    """The last valid ping to arrive per vehicle, even if its event time is older."""
    m = motion(spark, tables).select("seq", "vid", "rt", "des", "tmstmp", "event_time", "speed",
                                     "inside", "timestamp_produced")
    return latest_fixes(m).select("vid", "seq", "rt", "des", "tmstmp", "event_time", "speed",
                                  "inside", "timestamp_produced")


def vehicle_route_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Valid pings whose route differs from the vehicle's previous valid ping's route."""
    df = previous(spark, tables)
    return (df.where(F.col("prev_seq").isNotNull() & ~F.col("rt").eqNullSafe(F.col("prev_rt")))
            .select("seq", "vid", "prev_seq", "prev_rt", "rt"))


def geofence_entries(spark: SparkSession, tables: str) -> DataFrame:
    """Pings inside the rectangle whose previous valid ping was outside it."""
    df = motion(spark, tables)
    prev_inside = geofence(F.col("prev_lat"), F.col("prev_lon"))
    return (df.where(F.col("inside") & F.col("prev_seq").isNotNull() & ~prev_inside)
            .select("seq", "vid", "rt", "event_time", "prev_seq"))


def late_ping_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per vehicle: pings, repeats (no time step), late pings (time went back), forward steps."""
    df = motion(spark, tables)
    dt = F.col("dt_s")
    out = df.groupBy("vid").agg(
        F.count(F.lit(1)).alias("pings"),
        F.count(F.when(dt == 0, 1)).alias("repeats"),
        F.count(F.when(dt < 0, 1)).alias("late"),
        F.count(F.when(dt > 0, 1)).alias("forward"),
    )
    return out.select("vid", "pings", "repeats", "late", "forward",
                      ((F.col("pings") - F.col("forward")) / F.col("pings"))
                      .alias("share_zero_speed"))


def speed_outliers(spark: SparkSession, tables: str, max_kmh: float = 120.0) -> DataFrame:
    """Pings with an implausibly high derived speed, with the fix that produced it."""
    df = motion(spark, tables)
    return (df.where(F.col("speed") > F.lit(float(max_kmh)))
            .select("seq", "vid", "rt", "speed", "dt_s", "prev_seq", "lat", "lon",
                    "prev_lat", "prev_lon"))


def vehicle_daily_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per vehicle and UTC day: pings, distance covered, top and mean speed, time span."""
    df = motion(spark, tables)
    dist = F.when(F.col("prev_seq").isNotNull(),
                  planar_distance_m(F.col("lat"), F.col("lon"), F.col("prev_lat"), F.col("prev_lon")))
    return (df.groupBy("vid", F.to_date("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("pings"),
                 F.coalesce(F.sum(dist), F.lit(0.0)).alias("distance_m"),
                 F.max("speed").alias("max_speed"),
                 F.avg("speed").alias("avg_speed"),
                 F.min("event_time").alias("first_event"),
                 F.max("event_time").alias("last_event")))


def hourly_fleet_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per route and hour: active vehicles, pings, pings inside the rectangle, mean speed."""
    df = motion(spark, tables)
    return (df.groupBy(epoch_floor(F.col("event_time"), 3600).alias("hour"), "rt")
            .agg(F.countDistinct("vid").alias("vehicles"),
                 F.count(F.lit(1)).alias("pings"),
                 F.count(F.when(F.col("inside"), 1)).alias("inside"),
                 F.avg("speed").alias("avg_speed")))


def feed_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Seconds from a ping's event minute to its publication, per route and hour."""
    v = valid(spark, tables).where(F.col("timestamp_produced").isNotNull())
    lag_s = (F.unix_micros("timestamp_produced") - F.unix_micros("event_time")) / F.lit(1e6)
    return (v.groupBy(epoch_floor(F.col("event_time"), 3600).alias("hour"), "rt")
            .agg(F.count(F.lit(1)).alias("pings"),
                 F.avg(lag_s).alias("avg_lag_s"),
                 F.max(lag_s).alias("max_lag_s")))


def route_delayed_share(spark: SparkSession, tables: str) -> DataFrame:
    """Share of valid pings that the feed flags as delayed, per route and hour.

    Only a JSON true or false in the ping's ``dly`` member counts; pings
    without one are left out.
    """
    v = valid(spark, tables).withColumn("late", F.from_json("value", "dly boolean", JSON_OPTIONS)["dly"])
    return (v.where("late is not null")
            .groupBy(epoch_floor(F.col("event_time"), 3600).alias("hour"), "rt")
            .agg(F.count(F.lit(1)).alias("pings"), F.count(F.when(F.col("late"), 1)).alias("delayed"))
            .withColumn("delayed_share", F.col("delayed") / F.col("pings")))


def reject_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected messages per broker hour and reason, with the hour's message count."""
    c = classified(spark, tables)
    per_hour = (messages(spark, tables)
                .groupBy(epoch_floor(F.col("broker_ts"), 3600).alias("hour"))
                .agg(F.count(F.lit(1)).alias("messages")))
    rejects = reject_rows(c, keep=("seq", "value", "broker_ts"))
    return summarize_rejects(rejects, per_hour)


def summarize_rejects(rejects_with_ts: DataFrame, per_hour: DataFrame) -> DataFrame:
    counts = (rejects_with_ts.groupBy(epoch_floor(F.col("broker_ts"), 3600).alias("hour"), "reason")
              .agg(F.count(F.lit(1)).alias("rejects")))
    return (counts.join(per_hour, "hour")
            .select("hour", "reason", "rejects", "messages",
                    (F.col("rejects") / F.col("messages")).alias("share")))


def route_speed_from_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Mean ping speed per five-minute bucket and route, straight from the topic."""
    rows = history_rows(motion(spark, tables))
    return (rows.groupBy(epoch_floor(F.col("timestamp"), config.BUCKET_SECONDS).alias("time"),
                         "route_id")
            .agg(F.count(F.lit(1)).alias("pings"), F.avg("speed").alias("avg_speed"))
            .orderBy("time"))


def route_speed_without_repeats(spark: SparkSession, tables: str,
                                chunk_rows: int = config.SEQUENCE_CHUNK_ROWS) -> DataFrame:
    """Route speed per bucket after dropping repeated polls of the same feed minute.

    A ping is a repeat when its vehicle's previous valid ping has the same
    event time and position; repeats never start a chain, so a run of
    repeats collapses onto its first ping and speeds are derived again on
    the kept pings only.
    """
    v = fixes(spark, tables)
    marked = with_previous_fix(v, chunk_rows)
    repeat = (F.col("prev_seq").isNotNull()
              & F.col("event_time").eqNullSafe(F.col("prev_event_time"))
              & F.col("lat").eqNullSafe(F.col("prev_lat"))
              & F.col("lon").eqNullSafe(F.col("prev_lon")))
    kept = marked.where(~repeat).select(*v.columns)
    df = vehicle_motion(kept, chunk_rows)
    return (df.groupBy(epoch_floor(F.col("event_time"), config.BUCKET_SECONDS).alias("time"), "rt")
            .agg(F.count(F.lit(1)).alias("pings"), F.avg("speed").alias("avg_speed")))


def approx_top_vehicles(spark: SparkSession, tables: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """The ``k`` keys sending the most messages, malformed messages included.

    A frequent-items sketch holds at most ``tracked`` keys a task, however
    many there are. Counts are off by at most about ``3.5 / tracked`` of all
    messages, and exact while there are no more keys than that.
    """
    heaviest = F.call_function("approx_top_k", F.col("key"), F.lit(int(k)), F.lit(int(tracked)))
    top = messages(spark, tables).agg(heaviest.alias("_top")).select(F.inline("_top"))
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("count"), F.asc("item"))).cast("int").alias("rank"),
        F.col("item").alias("key"), F.col("count").cast("double").alias("approx_messages"))


def vehicle_reporting_gaps(spark: SparkSession, tables: str,
                           min_gap_seconds: int = config.WEATHER_REFRESH_SECONDS) -> DataFrame:
    """Valid pings that follow a silence: more than ``min_gap_seconds`` of event time
    since the vehicle's previous valid ping. Shows where a vehicle stopped reporting."""
    df = motion(spark, tables)
    return (df.where(F.col("dt_s") > F.lit(int(min_gap_seconds)))
            .select("seq", "vid", "rt", "prev_seq", "prev_event_time", "event_time",
                    F.col("dt_s").alias("gap_s")))


def fence_visits(spark: SparkSession, tables: str,
                 chunk_rows: int = config.SEQUENCE_CHUNK_ROWS) -> DataFrame:
    """Each visit of a vehicle to the downtown rectangle, in topic order.

    A visit starts at a ping inside whose previous valid ping was outside (or
    the vehicle's first ping, if inside) and ends at the first ping outside
    after it. Visits are numbered per vehicle by a running count of entries
    (summed per chunk of the topic, so a busy vehicle is spread over tasks); one aggregate per visit then takes the entry, the
    last ping inside and the exit. Columns: entry and exit pings, event
    times, pings inside and the dwell in seconds (null while the vehicle is
    still inside at the end).
    """
    df = motion(spark, tables, chunk_rows)
    prev_inside = F.coalesce(F.col("prev_seq").isNotNull() & geofence(F.col("prev_lat"), F.col("prev_lon")),
                             F.lit(False))
    flagged = df.select("seq", "vid", "event_time", "inside", prev_inside.alias("prev_inside"))
    entry = F.col("inside") & ~F.col("prev_inside")
    numbered = with_running_total(
        flagged, ["vid"], [F.col("seq")], floor_div(F.col("seq"), chunk_rows),
        F.when(entry, 1).otherwise(0), alias="visit_no",
        stage_at=temporary_location(spark, "fence-visits"))
    inside_seq = F.when(F.col("inside"), F.col("seq"))
    exit_seq = F.when(~F.col("inside") & F.col("prev_inside"), F.col("seq"))
    visits = (numbered.where(F.col("visit_no") > 0)
              .groupBy("vid", "visit_no")
              .agg(F.min_by(F.struct("seq", "event_time"), inside_seq).alias("_in"),
                   F.max_by("event_time", inside_seq).alias("last_inside_at"),
                   F.count(inside_seq).alias("pings_inside"),
                   F.min_by(F.struct("seq", "event_time"), exit_seq).alias("_out")))
    return visits.select(
        "vid", F.col("visit_no").cast("long").alias("visit_no"),
        F.col("_in.seq").alias("entry_seq"), F.col("_in.event_time").alias("entered_at"),
        "last_inside_at", "pings_inside",
        F.col("_out.seq").alias("exit_seq"), F.col("_out.event_time").alias("exited_at"),
        (F.unix_seconds("_out.event_time") - F.unix_seconds("_in.event_time")).alias("dwell_s"))
