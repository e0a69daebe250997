"""Properties over generated topics, dashboard ordering, and the shape of the batch plan."""

from __future__ import annotations

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.operators.motion import vehicle_motion
from fleetlens.operators.validate import classify_pings, reject_rows, valid_pings
from fleetlens.plans import history, topic
from fleetlens.sources.topic import decode_pings

from conftest import normalized, tables
from pings import messages, ping

coord = st.one_of(st.sampled_from(["41.88", "n/a", "", "NaN", "inf", "0.0", "41.8755"]),
                  st.floats(41.8, 41.95, allow_nan=False).map(lambda x: f"{x:.6f}"),
                  st.floats(41.8, 41.95, allow_nan=False))
tmstmp = st.one_of(st.sampled_from(["20240101 24:00", "bad", "", "20240101 08:05:30"]),
                   st.tuples(st.integers(0, 23), st.integers(0, 59)).map(
                       lambda t: f"20240101 {t[0]}:{t[1]:02d}"))
# Generated messages, made up for the test: broken texts and pings with good and bad fields.
message = st.one_of(
    st.sampled_from(["{bad", "[1]", "{}", None]),
    st.builds(lambda v, t, la, lo: ping(v, t, la, lo), st.sampled_from(["a", "b", "c", ""]),
              tmstmp, coord, st.floats(-87.7, -87.6, allow_nan=False).map(lambda x: f"{x:.6f}")))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(message, min_size=1, max_size=40), st.integers(0, 10 ** 6))
def test_every_message_accounted_and_order_free(spark, values, seed):
    df = messages(spark, values)
    c = classify_pings(decode_pings(df))
    valid = valid_pings(c)
    rejects = reject_rows(c)
    too_long = c.where(F.col("too_long")).count()
    assert valid.count() + rejects.count() == df.count() + too_long
    base = vehicle_motion(valid).select("seq", "speed", "dt_s", "prev_seq")
    rows = base.collect()
    assert all(r.speed is not None and r.speed >= 0 for r in rows)
    shuffled = df.orderBy(F.rand(seed)).repartition(random.Random(seed).randint(1, 7))
    again = vehicle_motion(valid_pings(classify_pings(decode_pings(shuffled))), chunk_rows=3) \
        .select("seq", "speed", "dt_s", "prev_seq")
    assert normalized(again.collect()) == normalized(rows)


def test_dashboard_orders(spark):
    scale = tables("sf0.01")
    times = [r.time for r in history.avg_speed_per_route(spark, scale).collect()]
    assert times == sorted(times)
    newest_first = [r.time for r in history.live_bus_map(spark, scale, as_of="2024-03-03 23:00:00").collect()]
    assert newest_first and newest_first == sorted(newest_first, reverse=True)


def test_batch_speed_plan_stays_in_the_jvm(spark):
    plan = topic.vehicle_speed(spark, tables("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    for python_node in ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    for line in plan.splitlines():
        if "Window [" in line:
            assert "windowspecdefinition(vid" in line


def test_history_dashboards_read_only_needed_columns(spark):
    scale = tables("sf0.01")
    cases = {
        history.avg_speed_per_route: "ReadSchema: struct<route_id:string,timestamp:timestamp,speed:double>",
        history.bus_geometries: "ReadSchema: struct<vehicle_id:string,timestamp:timestamp,geom:string>",
    }
    for query, schema in cases.items():
        plan = query(spark, scale, "2024-03-02 00:00:00", "2024-03-02 06:00:00") \
            ._jdf.queryExecution().executedPlan().toString()
        assert schema in plan
        assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
