"""Streaming jobs give the batch results, across micro-batch splits and a restart."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import history, live, topic
from fleetlens.sources.tables import read_stream_table, read_table
from fleetlens.streaming import jobs as S

from conftest import assert_same_rows, tables

SCALE = tables("sf0.001")


def land(df, folder, order_col, parts):
    """Write ``df`` as ``parts`` files cut along ``order_col``, each newer than the last."""
    os.makedirs(folder, exist_ok=True)
    df = df.withColumn("_o", F.col(order_col).cast("double"))
    bounds = df.approxQuantile("_o", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond = cond & (F.col("_o") > F.lit(edges[i]))
        if edges[i + 1] is not None:
            cond = cond & (F.col("_o") <= F.lit(edges[i + 1]))
        tmp = f"{folder}/.tmp-{i}"
        df.where(cond).drop("_o").coalesce(1).write.parquet(tmp)
        src = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        dst = f"{folder}/part-{i:03d}.parquet"
        os.rename(f"{tmp}/{src}", dst)
        paths.append(dst)
        time.sleep(0.05)
    return paths


def staged_source(spark, scratch, name, order_col, parts=4, scale=SCALE):
    """Land a table in parts; return (landing folder, paths) with only the first half visible."""
    landing = f"{scratch}/landing-{name}"
    hidden = f"{scratch}/hidden-{name}"
    paths = land(read_table(spark, scale, name, spread_rows=False), hidden, order_col, parts)
    os.makedirs(landing, exist_ok=True)
    return landing, paths


def reveal(paths, landing, upto):
    for p in paths[:upto]:
        dst = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(dst):
            os.link(p, dst)
            os.utime(dst, None)
            time.sleep(0.05)


def run_twice(spark, scratch, name, order_col, start_job, scale=SCALE):
    """Run a stream over the first half of the files, stop, land the rest, restart."""
    landing, paths = staged_source(spark, scratch, name, order_col, scale=scale)
    for upto in (len(paths) // 2, len(paths)):
        reveal(paths, landing, upto)
        src = read_stream_table(spark, landing, name, max_files_per_trigger=1, file_glob="*.parquet")
        q = start_job(src)
        q.awaitTermination()
        assert q.exception() is None


def test_stream_vehicle_speed_equals_batch(spark, scratch):
    run_twice(spark, scratch, "ping_messages", "seq",
              lambda src: S.vehicle_speed(src, f"{scratch}/out", f"{scratch}/ckpt", chunk_rows=20, compact_every=2))
    got = spark.read.parquet(f"{scratch}/out").select("seq", "vid", "rt", "event_time", "dt_s",
                                                       "speed", "inside")
    assert_same_rows(got.collect(), topic.vehicle_speed(spark, SCALE).collect())


@pytest.mark.parametrize("compact_every", [1, 20])
def test_stream_processing_job_equals_batch(spark, scratch, compact_every):
    root = f"{scratch}/proc"
    run_twice(spark, scratch, "ping_messages", "seq",
              lambda src: S.process_topic(src, root, f"{scratch}/ckpt", chunk_rows=50,
                                          compact_every=compact_every))
    got = S.read_history(spark, root)
    assert_same_rows(got.collect(), topic_history_rows(spark))
    ids = got.groupBy("id").count().where("count > 1").count()
    assert ids == 0
    rejects = spark.read.parquet(f"{root}/rejects").select("seq", "value", "reason")
    assert_same_rows(rejects.collect(), topic.ping_rejects(spark, SCALE).collect())
    from fleetlens.plans.jobs import latest_instant
    as_of = latest_instant(topic.classified(spark, SCALE), "timestamp_produced")
    want = live.live_view_as_of(spark, SCALE, as_of).collect()
    assert want
    assert_same_rows(S.read_live(spark, root, as_of).collect(), want)


def topic_history_rows(spark):
    from fleetlens.plans.jobs import topic_history
    return topic_history(spark, SCALE).collect()


def test_stream_rejects_and_rate_equal_batch(spark, scratch):
    run_twice(spark, scratch, "ping_messages", "seq",
              lambda src: S.quarantine(src, f"{scratch}/rej", f"{scratch}/ckpt1"))
    assert_same_rows(spark.read.parquet(f"{scratch}/rej").collect(),
                     topic.ping_rejects(spark, SCALE).collect())


def test_stream_reject_rate_equals_batch(spark, scratch):
    run_twice(spark, scratch, "ping_messages", "seq",
              lambda src: S.reject_rate(src, f"{scratch}/rate", f"{scratch}/ckpt2"))
    got = spark.read.parquet(f"{scratch}/rate").select("hour", "reason", "rejects", "messages", "share")
    assert_same_rows(got.collect(), topic.reject_summary(spark, SCALE).collect())


def test_stream_route_speed_equals_batch(spark, scratch):
    run_twice(spark, scratch, "bus_history", "id",
              lambda src: S.route_speed(src, f"{scratch}/rs", f"{scratch}/ckpt"))
    got = spark.read.parquet(f"{scratch}/rs").select("time", "route_id", "avg_speed")
    assert_same_rows(got.collect(), history.avg_speed_per_route(spark, SCALE).collect())


ODD = tables("odd")


def silences_by_hand(messages, valid_seqs, wait=300):
    """(last seq, silent from) of every silence, by a loop over the topic in order of broker time."""
    last, found = {}, []
    clock = max(m.broker_ts for m in messages)
    for m in sorted(messages, key=lambda m: (m.broker_ts, m.seq)):
        vid = valid_seqs.get(m.seq)
        if vid is not None:
            if vid in last and (m.broker_ts - last[vid].broker_ts).total_seconds() >= wait:
                found.append(last[vid])
            last[vid] = m
    found += [m for m in last.values() if (clock - m.broker_ts).total_seconds() >= wait]
    return sorted((m.seq, m.broker_ts) for m in found)


def test_silent_vehicles_in_any_split_and_after_a_restart(spark, scratch):
    run_twice(spark, scratch, "ping_messages", "broker_ts",
              lambda src: S.silent_vehicles(src, f"{scratch}/out", f"{scratch}/ckpt"))
    got = spark.read.parquet(f"{scratch}/out").collect()
    valid = {r.seq: r.vid for r in topic.ping_validate(spark, SCALE).collect()}
    want = silences_by_hand(read_table(spark, SCALE, "ping_messages").collect(), valid)
    assert want and sorted((r.last_seq, r.last_at) for r in got) == want
    assert all((r.silent_at - r.last_at).total_seconds() == 300 and valid[r.last_seq] == r.vid for r in got)
