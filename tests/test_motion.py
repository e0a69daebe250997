"""Validation, previous fix, speed and the fence flag on small built topics."""

from __future__ import annotations

import json
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetlens.functions import half_even_hundredths
from fleetlens.operators.motion import vehicle_motion, with_previous_fix
from fleetlens.operators.validate import classify_pings, reject_rows, valid_pings
from fleetlens.sources.topic import decode_pings

from pings import GOLDEN, GOLDEN_SPEED, messages, ping


def motion_of(spark, values, **kw):
    return vehicle_motion(valid_pings(classify_pings(decode_pings(messages(spark, values)))), **kw)


@pytest.mark.parametrize("chunk_rows", [1 << 22, 3, 1])
def test_golden_trace_speeds(spark, chunk_rows):
    rows = motion_of(spark, GOLDEN, chunk_rows=chunk_rows).select("seq", "speed", "inside").collect()
    got = {r.seq: (r.speed, r.inside) for r in rows}
    assert got == GOLDEN_SPEED


def test_golden_previous_fix_follows_topic_order(spark):
    rows = {r.seq: r for r in motion_of(spark, GOLDEN).collect()}
    assert rows[6].prev_seq == 4          # the bad coordinate at seq 5 is skipped
    assert rows[8].prev_seq == 7          # the late ping replaced the state
    assert rows[7].dt_s == -180
    assert rows[1].prev_seq is None and rows[1].dt_s is None
    assert rows[9].event_time == datetime(2024, 1, 1, 12, 59)
    assert rows[10].event_time == datetime(2024, 1, 1, 13, 0)


def test_golden_rejects(spark):
    c = classify_pings(decode_pings(messages(spark, GOLDEN)))
    got = {r.seq: r.reason for r in reject_rows(c).collect()}
    assert got == {5: "bad_position", 12: "bad_time"}


# Deliberately broken messages, made up for the test.
EDGE_MESSAGES = [
    "{bad", "[1]", "{}", None, '"text"', json.dumps({"tmstmp": "20240101 08:00", "lat": "1", "lon": "1"}),
    ping("", "20240101 08:00", "41.88", "-87.63"),
    ping("2001", "20240101 08:00", None, "-87.63"),
    ping("2002", "20240101 08:00", "", "-87.63"),
    ping("2003", "20240101 08:00", "nan", "-87.63"),
    ping("2004", "20240101 08:00", "inf", "-87.63"),
    ping("2005", "20240101 08:00", 41.88, -87.63),
    ping("2006", "20240101 8:05", "41.88", "-87.63"),
    ping("2007", "20240230 08:05", "41.88", "-87.63"),
    ping("2008", "20240101 24:00", "41.88", "-87.63"),
    ping("2009", "20240101 08:00", "0.0", "0.0"),
    ping("2010", "20240101 08:00", "1.5d", "-87.63"),
    ping("x" * 51, "20240101 08:00", "41.88", "-87.63"),
    ping("2011", "20240101 08:00", "41.88", "-87.63", weather={"condition": "y" * 101}),
    {"vid": "2012", "tmstmp": "20240101 08:00", "lon": "-87.63"},
]
EDGE_REASONS = {1: "not_json", 2: "not_json", 3: "no_vid", 4: "not_json", 5: "not_json",
                6: "no_vid", 7: "no_vid", 8: "bad_position", 9: "bad_position",
                10: "bad_position", 11: "bad_position", 14: "bad_time", 15: "bad_time",
                17: "bad_position", 18: "too_long", 19: "too_long", 20: "bad_position"}


def test_edge_cases(spark):
    df = messages(spark, EDGE_MESSAGES)
    c = classify_pings(decode_pings(df))
    rejects = {r.seq: r.reason for r in reject_rows(c).collect()}
    assert rejects == EDGE_REASONS
    valid = {r.seq: r for r in valid_pings(c).collect()}
    assert set(valid) == {12, 13, 16, 18, 19}
    assert valid[12].lat_text == "41.88" and valid[12].lat == 41.88
    assert valid[13].event_time == datetime(2024, 1, 1, 8, 5)
    assert valid[16].lat == 0.0
    assert valid[12].weather_condition == "Unknown" and valid[12].temperature == 0.0
    # every message is valid or rejected; only too_long ones are both
    assert len(valid) + len(rejects) == df.count() + 2


def test_rounding_ties_follow_the_binary_value(spark):
    values = [2.675, 2.665, 0.125, 0.765, 1.005, 0.0, 147.5149999, 6.66]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(half_even_hundredths(F.col("v"))).collect()]
    assert got == [round(v, 2) for v in values]
    assert got[:4] == [2.67, 2.67, 0.12, 0.77]


def test_rounding_matches_python_on_random_doubles(spark):
    rng = random.Random(7)
    values = [rng.randint(0, 10 ** 6) / 1000 + rng.choice([0.0, 0.0005, 0.005]) for _ in range(3000)]
    values += [rng.random() * 200 for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(half_even_hundredths(F.col("v"))).collect()]
    assert got == [round(v, 2) for v in values]


def brute_previous(values):
    """The previous valid ping per vehicle in seq order, by a plain loop."""
    last, out = {}, {}
    for seq, v in values:
        out[seq] = last.get(v["vid"])
        last[v["vid"]] = seq
    return out


@pytest.mark.parametrize("chunk_rows", [1, 2, 5, 1000])
def test_chunked_previous_matches_plain_loop(spark, chunk_rows):
    rng = random.Random(chunk_rows)
    values = []
    for seq in range(1, 300):
        vid = "hot" if rng.random() < 0.4 else f"v{rng.randint(1, 12)}"
        values.append(ping(vid, f"20240101 {rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}",
                           f"{41.8 + rng.random() / 10:.6f}", f"{-87.7 + rng.random() / 10:.6f}"))
    v = valid_pings(classify_pings(decode_pings(messages(spark, values))))
    got = {r.seq: r.prev_seq for r in with_previous_fix(v, chunk_rows=chunk_rows).collect()}
    assert got == brute_previous(list(enumerate(values, start=1)))


def test_resume_from_saved_state(spark):
    from fleetlens import schemas
    state = spark.createDataFrame([("1001", 41.879, -87.630, 1704095940), ("9999", 1.0, 1.0, 0)],
                                  schemas.SPEED_STATE)
    for chunk_rows in (1 << 22, 2):
        rows = {r.seq: r for r in motion_of(spark, GOLDEN, state=state, chunk_rows=chunk_rows).collect()}
        assert rows[1].from_state and rows[1].speed == 6.66   # 111 m in 60 s from the saved fix
        assert rows[1].prev_seq is None
        assert not rows[9].from_state and rows[9].speed == 0.0
        assert rows[3].speed == 6.66


def test_fence_visits_same_when_split_into_chunks(spark):
    from fleetlens.plans import topic
    from conftest import assert_same_rows, tables
    scale = tables("sf0.001")
    one = topic.fence_visits(spark, scale).collect()
    split = topic.fence_visits(spark, scale, chunk_rows=37).collect()
    assert one
    assert_same_rows(split, one)


def test_event_time_in_a_feed_zone(spark):
    df = messages(spark, [ping("1", "20240101 08:00", "41.88", "-87.63")])
    chicago = valid_pings(classify_pings(decode_pings(df), source_tz="America/Chicago")).first()
    utc = valid_pings(classify_pings(decode_pings(df))).first()
    assert utc.event_time == datetime(2024, 1, 1, 8, 0)
    assert chicago.event_time == datetime(2024, 1, 1, 14, 0)


def test_split_plan_windows_per_vehicle_and_chunk(spark):
    v = valid_pings(classify_pings(decode_pings(messages(spark, GOLDEN))))
    plan = with_previous_fix(v, chunk_rows=2)._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("_chunk" in line for line in windows if "lag(_w" in line or "[vid" in line)
