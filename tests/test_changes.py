"""Lasting speed changes against a search over all ways to cut a series."""

from __future__ import annotations

import random
from bisect import insort
from datetime import datetime, timedelta
from statistics import median

import pytest

from fleetlens.operators.changes import speed_changes
from fleetlens.plans import history

from conftest import tables

START = datetime(2024, 3, 2)
SCHEMA = "time timestamp, route_id string, avg_speed double"


def cost(speeds, price):
    return price + sum(abs(x - median(speeds)) for x in speeds)


def smallest_total(speeds, shortest, price):
    """Cost of the best cut, trying every stretch; a further speed adds its distance from the middle two."""
    if len(speeds) < 2 * shortest:
        return cost(speeds, price)
    best = [0.0] + [float("inf")] * len(speeds)
    for start in range(len(speeds)):
        part, spread = [speeds[start]], 0.0
        for end in range(start + 1, len(speeds) + 1):
            if end - start >= shortest:
                best[end] = min(best[end], best[start] + spread + price)
            if end < len(speeds):
                x, low, high = speeds[end], part[(len(part) - 1) // 2], part[len(part) // 2]
                spread += max(low - x, x - high, 0.0)
                insort(part, x)
    return best[-1]


def check(series, found, shortest, price):
    """The stretches found cover each series in order, at the smallest total cost, with right figures."""
    assert {r.route_id for r in found} == set(series)
    for route, points in series.items():
        points, rest, total, before = sorted(points), sorted(points), 0.0, None
        for r in sorted((r for r in found if r.route_id == route), key=lambda r: r.started_at):
            part, rest = rest[:r.buckets], rest[r.buckets:]
            speeds = [v for _, v in part]
            assert (r.started_at, r.ended_at) == (part[0][0], part[-1][0])
            assert len(part) >= min(shortest, len(points))
            assert r.median_speed == pytest.approx(median(speeds))
            assert r.change == (None if before is None else pytest.approx(r.median_speed - before))
            total, before = total + cost(speeds, price), r.median_speed
        assert not rest
        assert total == pytest.approx(smallest_total([v for _, v in points], shortest, price))


def test_cuts_are_the_cheapest(spark):
    rng = random.Random(5)
    series = {None: [rng.gauss(20, 3) for _ in range(40)] + [rng.gauss(9, 3) for _ in range(30)],
              "short": [1.0, 50.0, 2.0], "one": [7.0], "flat": [4.0] * 30,
              "steps": [float(10 * (i // 9) % 40 + rng.randint(0, 6)) for i in range(90)],
              "noise": [rng.expovariate(0.05) for _ in range(80)]}
    series = {k: [(START + timedelta(minutes=5 * i), v) for i, v in enumerate(s)] for k, s in series.items()}
    odd = [(None, "flat", 99.0), (START - timedelta(days=1), "flat", None), (START - timedelta(days=2), "flat", float("nan"))]
    rows = spark.createDataFrame([(t, k, v) for k, s in series.items() for t, v in s] + odd, SCHEMA)
    for shortest, price in ((12, 60.0), (3, 10.0), (1, 0.5)):
        check(series, speed_changes(rows, shortest, price).collect(), shortest, price)


def test_no_buckets_give_no_stretches(spark):
    assert speed_changes(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_changes_of_the_stored_history(spark, scale):
    series = {}
    for r in history.avg_speed_per_route(spark, tables(scale)).collect():
        if r.time is not None and r.avg_speed is not None:
            series.setdefault(r.route_id, []).append((r.time, r.avg_speed))
    check(series, history.route_speed_changes(spark, tables(scale)).collect(), 12, 60.0)
