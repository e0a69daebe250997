"""Jobs that write: the topic processing job, history maintenance, restart from state.

Each job reads its inputs once, stages what several outputs share as a
written table under the shared folder (so a lost executor recomputes from
that table, not from the topic), writes its outputs, and returns the rows it
produced read back from storage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import config, schemas
from fleetlens.operators import history as H
from fleetlens.operators import live as L
from fleetlens.operators.motion import next_state, vehicle_motion
from fleetlens.operators.validate import classify_pings, reject_rows, valid_pings
from fleetlens.plans.topic import fixes, motion
from fleetlens.session import new_location, temporary_location
from fleetlens.sources.tables import is_stored, read_table
from fleetlens.sources.topic import decode_pings


@dataclass(frozen=True)
class ProcessOutputs:
    """Where the processing job keeps its tables."""

    root: str

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def live(self) -> str:
        return f"{self.root}/live"

    @property
    def state(self) -> str:
        return f"{self.root}/state"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a temporary table once and read it back, cutting the lineage there."""
    path = temporary_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_history_once(rows: DataFrame, path: str) -> None:
    """Append history rows by event date, skipping ids the table already holds.

    Only the partitions of the dates being appended are read for the check
    (one row per date reaches the driver to name them), so the cost follows
    the appended rows, not the table; re-running the same input adds nothing.
    """
    spark = rows.sparkSession
    new = H.with_event_date(rows)
    if is_stored(spark, path):
        dates = [r[0] for r in new.select("event_date").distinct().collect()]
        known = [d for d in dates if d is not None]
        touched = F.col("event_date").isin(known) if known else F.lit(False)
        if len(known) < len(dates):
            touched = touched | F.col("event_date").isNull()
        existing = H.read_by_date(spark, path).where(touched).select("event_date", "id")
        cond = [new["id"] == existing["id"], new["event_date"].eqNullSafe(existing["event_date"])]
        new = new.join(existing, cond, "left_anti")
    H.write_by_date(new, path, mode="append")


def process_topic(messages: DataFrame, out: ProcessOutputs, batch_id: int = 0,
                  state: DataFrame | None = None, live_base: DataFrame | None = None,
                  as_of=None, chunk_rows: int = config.SEQUENCE_CHUNK_ROWS,
                  sinks: tuple[str, ...] = ("rejects", "history", "live")) -> DataFrame:
    """The processing job over a set of topic messages.

    Validates each message, quarantines rejects with a reason, derives speed
    (from ``state`` for vehicles seen before; only the batch's vehicles are
    taken from it) and the fence flag, stores history by event date and
    batch, upserts the live view as of
    ``as_of`` (default: the newest publish time of any message) and saves the new fixes of
    the batch's vehicles as a state delta.
    ``sinks`` names the outputs to write besides the state. Every output of
    batch ``batch_id`` replaces only that batch's earlier attempt, so a
    re-run of the batch leaves the same tables.
    Returns the enriched pings (valid pings with speed and flag).
    """
    spark = messages.sparkSession
    decoded = classify_pings(decode_pings(messages, keep=("seq", "key", "broker_ts")))
    # Only quarantined messages keep their text in the staged table: the raw JSON is the
    # bulk of the topic, and usable pings are carried by their typed fields.
    quarantined = F.col("reason").isNotNull() | F.col("too_long")
    classified = stage(decoded.withColumn("value", F.when(quarantined, F.col("value"))),
                       "classified-pings")
    if "rejects" in sinks:
        (reject_rows(classified).withColumn("batch_id", F.lit(int(batch_id)))
         .write.partitionBy("batch_id").option("partitionOverwriteMode", "dynamic")
         .mode("overwrite").parquet(out.rejects))
    valid = valid_pings(classified)
    if state is not None:
        state = state.join(valid.select("vid").distinct(), "vid", "left_semi")
    enriched = stage(vehicle_motion(valid, chunk_rows, state=state), "enriched-pings")
    if "history" in sinks:
        H.write_batch(H.history_rows(enriched), out.history, batch_id)
    if "live" in sinks:
        if as_of is None:
            as_of = latest_instant(classified, "timestamp_produced")
        if as_of is not None:
            new_live = L.live_rows(enriched, as_of, prune=False)
            base = live_base
            if base is None:
                prev = L.latest_snapshot_id(spark, out.live, below=batch_id)
                base = (L.read_snapshot(spark, out.live, prev) if prev is not None
                        else spark.createDataFrame([], schemas.LIVE_VIEW))
            L.write_snapshot(L.merge_by_key(base, new_live, as_of), out.live, batch_id)
    write_state(next_state(valid, state), out.state, batch_id, "delta")
    return enriched


def write_state(rows: DataFrame, path: str, batch_id: int, kind: str) -> None:
    """Store per-vehicle state for batch ``batch_id``: a ``delta`` (vehicles the batch
    saw) or a ``full`` snapshot; a re-run of the batch replaces its own rows."""
    (rows.select(*[f.name for f in schemas.SPEED_STATE.fields])
     .withColumn("batch_id", F.lit(int(batch_id))).withColumn("kind", F.lit(kind))
     .write.partitionBy("batch_id", "kind").option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").parquet(path))


def read_state(spark: SparkSession, path: str, below: int) -> DataFrame | None:
    """Per-vehicle state as it stood before batch ``below``.

    The newest full snapshot older than ``below`` plus the deltas written
    after it, the newest batch winning per vehicle. Only those partitions
    are read; None when nothing was stored.
    """
    if not is_stored(spark, path):
        return None
    stored = spark.read.parquet(path).where(F.col("batch_id") < F.lit(int(below)))
    full = stored.where(F.col("kind") == "full").agg(F.max("batch_id")).first()[0]
    if full is not None:
        stored = stored.where(((F.col("kind") == "full") & (F.col("batch_id") == F.lit(int(full))))
                              | ((F.col("kind") == "delta") & (F.col("batch_id") > F.lit(int(full)))))
    else:
        stored = stored.where(F.col("kind") == "delta")
    cols = [f.name for f in schemas.SPEED_STATE.fields if f.name != "vid"]
    latest = (stored.groupBy("vid")
              .agg(F.max_by(F.struct(*cols), "batch_id").alias("_s"))
              .select("vid", *[F.col("_s")[c].alias(c) for c in cols]))
    return latest.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SPEED_STATE.fields])


def compact_state(spark: SparkSession, path: str, batch_id: int) -> None:
    """Fold the deltas up to ``batch_id`` into a full snapshot stored at ``batch_id``."""
    merged = read_state(spark, path, batch_id + 1)
    if merged is not None:
        write_state(stage(merged, "state"), path, batch_id, "full")


def latest_instant(df: DataFrame, col: str) -> str | None:
    """The largest value of a timestamp column as UTC text (one scalar to the driver)."""
    us = df.agg(F.max(F.unix_micros(col))).first()[0]
    if us is None:
        return None
    return (datetime(1970, 1, 1) + timedelta(microseconds=int(us))).isoformat(sep=" ")


def process_ping_topic(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """Run the processing job over the whole topic; return the history rows written."""
    out = ProcessOutputs(location or new_location(spark, "process-topic"))
    process_topic(read_table(spark, tables, "ping_messages"), out)
    return H.read_by_date(spark, out.history).select(*schemas.HISTORY_COLUMNS)


def history_rows_conform(spark: SparkSession, tables: str) -> DataFrame:
    """Valid pings projected into the history columns, ``ok`` false where limits break."""
    return H.conformed_rows(motion(spark, tables))


def topic_history(spark: SparkSession, tables: str) -> DataFrame:
    """The topic's history rows, worked out once and read as often as a job needs them."""
    return stage(H.history_rows(motion(spark, tables)), "topic-history")


def id_base(archive: DataFrame) -> int:
    """First id above every archive id: appended rows use ``base + topic position``."""
    top = archive.agg(F.max("id")).first()[0]
    return 0 if top is None else int(top) + 1


def copy_archive(archive: DataFrame, path: str) -> None:
    """Store the archive as the date-partitioned history table at ``path``, unless one is there."""
    if not is_stored(archive.sparkSession, path):
        H.write_by_date(archive, path, mode="errorifexists")


def extend_history(archive: DataFrame, topic_rows: DataFrame, path: str) -> None:
    """Append topic history rows to the table at ``path``; repeat runs add nothing.

    New ids are ``base + seq`` with ``base`` above every archive id, so they
    are stable across runs and distinct from the archive's.
    """
    base = id_base(archive)
    append_history_once(topic_rows.withColumn("id", F.col("id") + F.lit(base)), path)


def backfill_dates(archive: DataFrame, topic_rows: DataFrame, path: str,
                   dates: list | None = None) -> None:
    """Replace the chosen event dates of the table at ``path`` with rows rebuilt from the topic.

    Only the chosen date partitions are overwritten; dates without rebuilt
    rows are emptied. Running it again gives the same table.
    """
    spark = archive.sparkSession
    base = id_base(archive)
    rows = H.with_event_date(topic_rows.withColumn("id", F.col("id") + F.lit(base)))
    if dates is None:
        # One row per event date: bounded by the days the topic spans.
        chosen = [r[0] for r in rows.select("event_date").distinct().collect()]
    else:
        chosen = [d if isinstance(d, date) else date.fromisoformat(str(d)[:10]) for d in dates]
    chosen = [d for d in chosen if d is not None]
    rebuilt = rows.where(F.col("event_date").isin(chosen)) if chosen else rows.limit(0)
    H.write_by_date(rebuilt, path, mode="overwrite")
    present = {r[0] for r in rebuilt.select("event_date").distinct().collect()}
    empty = [d for d in chosen if d not in present]
    if empty:
        empty_dates(spark, path, empty)


def empty_dates(spark: SparkSession, path: str, dates: list) -> None:
    """Overwrite the given date partitions of the history table at ``path`` with no rows.

    Spark's static partition overwrite replaces exactly those partitions; the
    table is registered for the statement under a unique name and dropped
    again (the data stays, as for any external table).
    """
    name = f"history_{uuid.uuid4().hex[:12]}"
    spark.catalog.createTable(name, path=path, source="parquet", schema=schemas.BUS_HISTORY_BY_DATE)
    try:
        empty_view = f"{name}_no_rows"
        spark.createDataFrame([], schemas.BUS_HISTORY).createOrReplaceTempView(empty_view)
        cols = ", ".join(f"`{c}`" for c in schemas.HISTORY_COLUMNS)
        for d in dates:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (event_date = DATE'{d.isoformat()}') "
                      f"SELECT {cols} FROM {empty_view}")
        spark.catalog.dropTempView(empty_view)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def history_extend(spark: SparkSession, tables: str, location: str | None = None) -> DataFrame:
    """The archive plus the topic's history rows, stored by event date.

    A table already at ``location`` is extended; a second run adds nothing.
    """
    path = location or new_location(spark, "history-extended")
    archive = read_table(spark, tables, "bus_history")
    copy_archive(archive, path)
    extend_history(archive, topic_history(spark, tables), path)
    return H.read_by_date(spark, path).select(*schemas.HISTORY_COLUMNS)


def history_backfill_dates(spark: SparkSession, tables: str, dates: list | None = None,
                           location: str | None = None) -> DataFrame:
    """The archive with the chosen dates rebuilt from the topic (default: the topic's dates).

    A table already at ``location`` is rebuilt in place; a second run gives the same rows.
    """
    path = location or new_location(spark, "history-backfilled")
    archive = read_table(spark, tables, "bus_history")
    copy_archive(archive, path)
    backfill_dates(archive, topic_history(spark, tables), path, dates)
    return H.read_by_date(spark, path).select(*schemas.HISTORY_COLUMNS)


def resume_speed_after_stop(spark: SparkSession, tables: str, location: str | None = None,
                            chunk_rows: int = config.SEQUENCE_CHUNK_ROWS) -> DataFrame:
    """Topic speeds continuing from the saved per-vehicle state; the new state is saved."""
    state = read_table(spark, tables, "speed_state")
    v = stage(fixes(spark, tables), "resumed-fixes")
    path = location or new_location(spark, "speed-state")
    next_state(v, state).write.parquet(path)
    return vehicle_motion(v, chunk_rows, state=state).select("seq", "vid", "speed", "from_state")
