"""Periods of service in any order of messages, after restarts and repeated batches."""

from __future__ import annotations

import glob
import os
import random
from datetime import datetime, timedelta

from fleetlens.operators.periods import add_pings, read_periods
from fleetlens.plans import topic
from fleetlens.sources.tables import read_stream_table
from fleetlens.streaming import jobs as S

from test_streaming import SCALE, run_twice

SCHEMA = "vid string, event_time timestamp"


def periods_by_hand(pings, gap=300):
    found, last = [], None
    for vid, at in sorted(pings):
        if last and last[0] == vid and (at - last[2]).total_seconds() <= gap:
            last[2], last[3] = at, last[3] + 1
        else:
            last = [vid, at, at, 1]
            found.append(last)
    return [tuple(p) for p in found]


def stored(spark, location):
    return sorted(tuple(r) for r in read_periods(spark, location, 300).collect())


def test_late_pings_join_periods_across_batches_and_midnight(spark, scratch):
    rng = random.Random(8)
    start = datetime(2024, 3, 1, 22)
    pings = [(rng.choice("ab"), start + timedelta(minutes=rng.randint(0, 1700))) for _ in range(700)]
    # A vehicle in service for two days without a pause, one ping missing until the last batch.
    steady = [("steady", start + timedelta(minutes=5 * i)) for i in range(600)]
    late = steady.pop(300)
    pings += steady
    rng.shuffle(pings)
    batches = [pings[:500], [], pings[500:900], pings[900:], [late, late]]
    seen = []
    for number, batch in enumerate(batches):
        seen += batch
        for _ in range(2 if number in (0, 3) else 1):  # a batch whose end wasn't recorded runs again
            add_pings(spark.createDataFrame(batch, SCHEMA), f"{scratch}/periods", number, 300)
        assert stored(spark, f"{scratch}/periods") == periods_by_hand(seen)
    assert [p for p in stored(spark, f"{scratch}/periods") if p[0] == "steady"] == [
        ("steady", start, start + timedelta(minutes=5 * 599), 601)]


def test_no_pings_give_no_periods(spark, scratch):
    add_pings(spark.createDataFrame([], SCHEMA), f"{scratch}/periods", 0, 300)
    assert stored(spark, f"{scratch}/periods") == []


def test_stream_with_restart_and_repeated_batch(spark, scratch):
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    run_twice(spark, scratch, "ping_messages", "seq", lambda src: S.service_periods(src, out, ckpt))
    want = periods_by_hand([(r.vid, r.event_time) for r in topic.ping_validate(spark, SCALE).collect()])
    assert want and stored(spark, out) == want
    # Without the record of its end, the last batch runs again.
    last = max(glob.glob(f"{ckpt}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    os.remove(f"{ckpt}/commits/.{os.path.basename(last)}.crc")
    landing = read_stream_table(spark, f"{scratch}/landing-ping_messages", "ping_messages", 1, "*.parquet")
    S.service_periods(landing, out, ckpt).awaitTermination()
    assert os.path.exists(last) and stored(spark, out) == want
