"""Streaming jobs: flatten, count, quarantine, measure, keep the live view and route speed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens import config, schemas
from fleetlens.functions import epoch_floor
from fleetlens.operators import history as H
from fleetlens.operators import live as L
from fleetlens.operators.motion import latest_fixes, next_state, vehicle_motion
from fleetlens.operators.periods import add_pings
from fleetlens.operators.validate import REJECT_REASONS, classify_pings, reject_rows, valid_pings
from fleetlens.operators.weather import attach_weather
from fleetlens.operators.producer import build_messages, route_filter
from fleetlens.operators.sequence import floor_div, with_previous
from fleetlens.plans.jobs import ProcessOutputs, compact_state, read_state, stage, write_state
from fleetlens.plans.jobs import process_topic as run_batch
from fleetlens.session import temporary_tables
from fleetlens.sources import feeds
from fleetlens.sources.tables import is_stored
from fleetlens.sources.topic import decode_pings

# Consecutive trip ids that share a partition of the stored trip status.
TRIPS_PER_PART = 100_000

# Seconds of a vehicle's pings that are put in order together when silences are looked for.
SILENCE_SLICE_SECONDS = 86_400


@dataclass(frozen=True)
class Trigger:
    """How often micro-batches run: ``available_now`` drains what has landed, then stops."""

    available_now: bool = True
    processing_time: str | None = None

    def apply(self, writer):
        if self.processing_time:
            return writer.trigger(processingTime=self.processing_time)
        return writer.trigger(availableNow=True)


def _file_sink(df: DataFrame, output: str, checkpoint: str, trigger: Trigger,
               partition_by: list[str] | None = None) -> StreamingQuery:
    """Exactly-once Parquet sink: readers of ``output`` see only committed batches."""
    writer = (df.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return trigger.apply(writer).start()


def _batch_sink(df: DataFrame, checkpoint: str, trigger: Trigger, handler,
                mode: str = "append") -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch.sparkSession):
            handler(batch, batch_id)

    writer = (df.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
              .outputMode(mode))
    return trigger.apply(writer).start()


def distinct_polls(responses: DataFrame) -> DataFrame:
    """Polls landed more than once pass once, even across micro-batches.

    Every poll id seen stays in the query's state, with no watermark: polls
    that land late, such as a backlog after an outage, pass like any other.
    """
    return responses.dropDuplicates(["poll_id"])


def new_polls(polls: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Polls that no earlier batch has seen, each once; their ids are added to the table at ``path``.

    The table is stored by date of the poll, and only the batch's own dates
    are read. A batch that is run again finds the same polls new.
    """
    spark = polls.sparkSession
    new = stage(feeds.distinct_polls(polls).withColumn("poll_date", F.to_date("polled_at")), "polls")
    if is_stored(spark, path):
        # One row for each date reaches the driver.
        dates = [r[0] for r in new.select("poll_date").distinct().collect()]
        seen = spark.read.parquet(path).where(F.col("poll_date").isin(dates) & (F.col("batch_id") < batch_id))
        new = stage(new.join(seen, ["poll_date", "poll_id"], "left_anti"), "new-polls")
    (new.select("poll_id", "poll_date", F.lit(int(batch_id)).alias("batch_id"))
     .write.partitionBy("poll_date", "batch_id").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path))
    return new.drop("poll_date")


def flatten_vehicles(responses: DataFrame, output: str, checkpoint: str,
                     trigger: Trigger = Trigger()) -> StreamingQuery:
    """One row per vehicle element of each good poll, written as polls land."""
    flat = feeds.flatten_vehicles(distinct_polls(responses), dedupe=False)
    cols = ["poll_id", "polled_at", "pos", *schemas.PING_FIELDS]
    return _file_sink(flat.select(*cols), output, checkpoint, trigger)


def count_polls(responses: DataFrame, output: str, checkpoint: str,
                trigger: Trigger = Trigger()) -> StreamingQuery:
    """Vehicle records per poll, one row per distinct poll, written as polls land.

    Each micro-batch also reports its totals as the observed metrics
    ``poll_counts`` (polls, failed or empty polls, vehicles) in the query's
    progress, for monitoring without reading the output.
    """
    counts = feeds.poll_counts(distinct_polls(responses), dedupe=False)
    counts = counts.observe("poll_counts", F.count(F.lit(1)).alias("polls"),
                            F.count(F.when(~F.col("ok") | (F.col("vehicles") == 0), 1)).alias("no_vehicles"),
                            F.sum("vehicles").alias("vehicles"))
    return _file_sink(counts, output, checkpoint, trigger)


def quarantine(messages: DataFrame, output: str, checkpoint: str,
               trigger: Trigger = Trigger()) -> StreamingQuery:
    """Rejected topic messages with their reason, appended as the topic is read.

    Each micro-batch reports its reject count as the observed metric
    ``rejects`` in the query's progress.
    """
    rejects = reject_rows(classify_pings(decode_pings(messages)))
    rejects = rejects.observe("rejects", F.count(F.lit(1)).alias("rejects"))
    return _file_sink(rejects, output, checkpoint, trigger)


def reject_rate(messages: DataFrame, output: str, checkpoint: str,
                trigger: Trigger = Trigger()) -> StreamingQuery:
    """Rejects per broker hour and reason with the hour's message count, kept current.

    One running aggregate per hour counts all messages and each reason; no
    watermark, so late messages still update their hour. Each batch writes
    the hours it changed into the result table (see ``merge_changes``).
    """
    c = classify_pings(decode_pings(messages, keep=("seq", "key", "broker_ts")))
    reason = F.coalesce(F.col("reason"), F.when(F.col("too_long"), F.lit("too_long")))
    counts = (c.groupBy(epoch_floor(F.col("broker_ts"), 3600).alias("hour"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   *[F.count(F.when(reason == r, 1)).alias(r) for r in REJECT_REASONS]))

    def write(batch: DataFrame, batch_id: int) -> None:
        stack = ", ".join(f"'{r}', `{r}`" for r in REJECT_REASONS)
        rows = (batch.selectExpr("hour", "messages",
                                 f"stack({len(REJECT_REASONS)}, {stack}) as (reason, rejects)")
                .where(F.col("rejects") > 0)
                .select("hour", "reason", "rejects", "messages",
                        (F.col("rejects") / F.col("messages")).alias("share"),
                        F.to_date("hour").alias("event_date")))
        merge_changes(rows, output, ["hour", "reason"], batch_id)

    return _batch_sink(counts, checkpoint, trigger, write, mode="update")


def merge_changes(changed: DataFrame, output: str, keys: list[str], batch_id: int,
                  partition_col: str = "event_date") -> None:
    """Upsert ``changed`` rows by ``keys`` into the table at ``output``.

    Only the partitions the batch touches are read, merged (new values win)
    and rewritten; the merged rows are staged first, since a partition
    cannot be read and overwritten by the same write. Re-running a batch
    writes the same values again.
    """
    spark = changed.sparkSession
    cols = changed.columns
    parts = [r[0] for r in changed.select(partition_col).distinct().collect()]
    new = changed.withColumn("_rank", F.lit(1))
    known = [x for x in parts if x is not None]
    touched = F.col(partition_col).isin(known) if known else F.lit(False)
    if len(known) < len(parts):
        touched = touched | F.col(partition_col).isNull()
    both = new
    if is_stored(spark, output):
        old = (spark.read.parquet(output).where(touched)
               .select(*cols).withColumn("_rank", F.lit(0)))
        both = new.unionByName(old)
    values = [c for c in cols if c not in keys]
    merged = (both.groupBy(*keys)
              .agg(F.max_by(F.struct(*values), "_rank").alias("_v"))
              .select(*keys, *[F.col("_v")[c].alias(c) for c in values]))
    (stage(merged, "merged").select(*cols).write.partitionBy(partition_col)
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(output))


def route_speed(history_rows: DataFrame, output: str, checkpoint: str,
                trigger: Trigger = Trigger(),
                bucket_seconds: int = config.BUCKET_SECONDS) -> StreamingQuery:
    """Mean speed per bucket and route, kept current as history rows arrive.

    A running aggregate of (sum, count) per bucket and route, with no
    watermark so late rows update old buckets. Each batch emits only the
    groups it changed; they are merged by key into the result table, whose
    partitions (event dates) are rewritten only when touched.
    """
    sums = (history_rows
            .groupBy(epoch_floor(F.col("timestamp"), bucket_seconds).alias("time"), "route_id")
            .agg(F.sum("speed").alias("_sum"), F.count("speed").alias("_n")))

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("time", "route_id", (F.col("_sum") / F.col("_n")).alias("avg_speed"),
                               F.to_date("time").alias("event_date"))
        merge_changes(changed, output, ["time", "route_id"], batch_id)

    return _batch_sink(sums, checkpoint, trigger, write, mode="update")


def vehicle_speed(messages: DataFrame, output: str, checkpoint: str,
                  trigger: Trigger = Trigger(), fence: config.Fence = config.DOWNTOWN,
                  chunk_rows: int = config.SEQUENCE_CHUNK_ROWS, compact_every: int = 20) -> StreamingQuery:
    """Speed and fence flag of every valid ping, written with the batch of its message.

    Each vehicle's last fix is kept in a table beside ``output``. A batch takes
    the fixes of its own vehicles from there, and a vehicle that sends most of a
    batch is cut into runs of at most ``chunk_rows`` messages. A late or repeated
    ping gets 0.0 and still becomes the fix the next speed is measured from.
    """
    saved = f"{output}-state"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fixes = stage(valid_pings(classify_pings(decode_pings(batch))).select(
            "seq", "vid", "rt", "lat", "lon", "event_time"), "speed-batch")
        state = read_state(spark, saved, batch_id)
        if state is not None:
            state = state.join(fixes.select("vid").distinct(), "vid", "left_semi")
        moved = vehicle_motion(fixes, chunk_rows, state=state, fence=fence)
        _replace_batch(moved.select("seq", "vid", "rt", "event_time", "dt_s", "speed", "inside"), output, batch_id)
        write_state(next_state(fixes, state), saved, batch_id, "delta")
        if compact_every and batch_id > 0 and batch_id % int(compact_every) == 0:
            compact_state(spark, saved, batch_id)

    return _batch_sink(messages, checkpoint, trigger, write)


def trip_status(positions: DataFrame, calls: DataFrame, output: str, checkpoint: str,
                trigger: Trigger = Trigger()) -> StreamingQuery:
    """One row per trip, kept current: its latest position, last stop and delay there.

    Positions and arrivals form one stream with a running maximum per trip
    and side, without a watermark, so a late row never replaces a later one.
    Each batch merges the trips it changed into the result table, stored by
    ranges of trip ids, of which only those touched are rewritten.
    """
    where = F.struct("timestamp", "position_id", "latitude", "longitude")
    stop = F.struct("arrived_at", "call_id", "stop_id", "scheduled_at")
    events = (positions.where("latitude is not null and longitude is not null")
              .select("trip_id", where.alias("position"))
              .unionByName(calls.where("arrived_at is not null").select("trip_id", stop.alias("arrival")),
                           allowMissingColumns=True))
    latest = events.groupBy("trip_id").agg(F.max("position").alias("p"), F.max("arrival").alias("a"))
    delay = (F.unix_micros("a.arrived_at") - F.unix_micros("a.scheduled_at")) / F.lit(1e6)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("trip_id", F.col("p.timestamp").alias("position_at"), "p.latitude", "p.longitude",
                            F.col("a.stop_id").alias("last_stop_id"), "a.arrived_at", delay.alias("delay_s"),
                            F.floor(F.col("trip_id") / TRIPS_PER_PART).cast("long").alias("trips"))
        merge_changes(rows, output, ["trip_id"], batch_id, partition_col="trips")

    return _batch_sink(latest, checkpoint, trigger, write, mode="update")


def weather_enrich(responses: DataFrame, kept_weather: DataFrame, output: str, checkpoint: str,
                   trigger: Trigger = Trigger()) -> StreamingQuery:
    """Attach the weather in effect at poll time to vehicle records as polls land.

    ``kept_weather`` is the thinned series (a static table). Each batch is
    joined with it by the batch as-of join; output partitions are per batch
    and replaced on a re-run of that batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        polls = new_polls(batch, f"{output}-polls", batch_id)
        flat = feeds.flatten_vehicles(polls, dedupe=False).select("poll_id", "pos", "vid", "polled_at")
        _replace_batch(attach_weather(flat, kept_weather), output, batch_id)

    return _batch_sink(responses, checkpoint, trigger, write)


def feed_to_topic(responses: DataFrame, kept_weather: DataFrame, output: str, checkpoint: str,
                  trigger: Trigger = Trigger(),
                  routes=config.POLLED_ROUTES) -> StreamingQuery:
    """The producer as a stream: each batch's polled elements published as keyed messages."""
    def write(batch: DataFrame, batch_id: int) -> None:
        polls = new_polls(batch, f"{output}-polls", batch_id)
        on_routes = route_filter(feeds.flatten_vehicles(polls, dedupe=False, keep_element=True), routes)
        _replace_batch(build_messages(attach_weather(on_routes, kept_weather)), output, batch_id)

    return _batch_sink(responses, checkpoint, trigger, write)


def _replace_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing an earlier attempt."""
    (df.withColumn("batch_id", F.lit(int(batch_id))).write.partitionBy("batch_id")
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(output))


def process_topic(messages: DataFrame, root: str, checkpoint: str, trigger: Trigger = Trigger(),
                  chunk_rows: int = config.SEQUENCE_CHUNK_ROWS,
                  sinks: tuple[str, ...] = ("rejects", "history", "live"),
                  compact_every: int = 20) -> StreamingQuery:
    """The processing job as a stream: each micro-batch runs the batch job.

    One read of the topic per batch feeds every sink: rejects, history (by
    event date and batch), the live view snapshot and the per-vehicle speed
    state. A batch reads the stored state of just the vehicles it contains,
    writes their new fixes as a delta, and every ``compact_every`` batches
    the deltas are folded into a full snapshot, so no batch rewrites the
    whole fleet's state. A batch re-run after a failure replaces its own
    outputs.
    """
    out = ProcessOutputs(root)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = read_state(spark, out.state, batch_id)
        run_batch(batch, out, batch_id=batch_id, state=state, chunk_rows=chunk_rows, sinks=sinks)
        if compact_every and batch_id > 0 and batch_id % int(compact_every) == 0:
            compact_state(spark, out.state, batch_id)

    return _batch_sink(messages, checkpoint, trigger, write)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """History rows written by ``process_topic``."""
    return H.read_by_date(spark, f"{root}/history").select(*schemas.HISTORY_COLUMNS)


def read_live(spark: SparkSession, root: str, as_of) -> DataFrame:
    """The live view written by ``process_topic`` as read at ``as_of``."""
    return L.visible(L.read_snapshot(spark, f"{root}/live"), as_of)


SILENCE_COLUMNS = ("last_seq", "vid", "rt", "lat", "lon", "last_at", "silent_at")


def silent_vehicles(messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = Trigger(),
                    seconds: int = config.LIVE_TTL_SECONDS) -> StreamingQuery:
    """One row for each time a vehicle sends no valid ping for ``seconds``, as soon as the topic's clock shows it.

    The clock is the latest broker time of any message. The last ping of each
    vehicle that isn't silent yet is kept beside ``output`` by batch, with the
    clock, so a batch reads and writes only the vehicles heard of lately. A
    reported vehicle leaves that table and starts anew when it returns. A batch
    that is run again replaces what it wrote.
    """
    open_pings = f"{output}-open"
    columns = ("seq", "vid", "rt", "lat", "lon", "broker_ts")
    wait = seconds * 1_000_000

    def silences(rows: DataFrame) -> DataFrame:
        ends = F.timestamp_micros(F.unix_micros("broker_ts") + wait)
        return rows.select("seq", "vid", "rt", "lat", "lon", "broker_ts", ends).toDF(*SILENCE_COLUMNS)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = stage(classify_pings(decode_pings(batch, keep=("seq", "key", "broker_ts"))).select(
            *columns, "reason"), "silence-batch")
        pings, clock = decoded.where("reason is null").select(*columns), decoded.agg(F.max(F.unix_micros("broker_ts"))).first()[0]
        if batch_id and is_stored(spark, open_pings):
            # The batch before wrote all vehicles still open, and the clock in a row without a vehicle.
            before = spark.read.parquet(open_pings).where(F.col("batch_id") == batch_id - 1).select(*columns)
            earlier = before.where("vid is null").select(F.unix_micros("broker_ts")).first()
            clock = max(t for t in (clock, earlier and earlier[0], -1) if t is not None)
            pings = pings.unionByName(before.where("vid is not null"))
        if clock is None:
            return
        ordered = pings.withColumn("at", F.struct("broker_ts", "seq"))
        gaps = with_previous(ordered, "vid", "at", ["seq", "vid", "rt", "lat", "lon", "broker_ts"],
                             floor_div(F.unix_micros("broker_ts"), SILENCE_SLICE_SECONDS * 1_000_000))
        returned = gaps.where(F.unix_micros("broker_ts") - F.unix_micros("_prev.broker_ts") >= wait).select("_prev.*")
        last = stage(latest_fixes(ordered, "at"), "last-pings")
        silent = F.lit(clock) - F.unix_micros("broker_ts") >= wait
        _replace_batch(silences(returned.select(*columns).unionByName(last.where(silent).select(*columns))), output, batch_id)
        now = spark.range(1).select(F.timestamp_micros(F.lit(clock)).alias("broker_ts"))
        _replace_batch(last.where(~silent).select(*columns).unionByName(now, allowMissingColumns=True), open_pings, batch_id)

    return _batch_sink(messages, checkpoint, trigger, write)


def service_periods(messages: DataFrame, output: str, checkpoint: str, trigger: Trigger = Trigger(),
                    gap_seconds: int = config.SERVICE_GAP_SECONDS) -> StreamingQuery:
    """When each vehicle was in service, by event time; ``read_periods`` gives the result.

    Late pings count however late they are: they extend a period, join two
    or form their own. See ``operators.periods`` for how they are stored.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        pings = valid_pings(classify_pings(decode_pings(batch))).select("vid", "event_time")
        add_pings(pings, output, batch_id, gap_seconds)

    return _batch_sink(messages, checkpoint, trigger, write)
