"""Nearest places, matched paths and passing times against plain Python."""

from __future__ import annotations

import itertools
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from fleetlens.operators.paths import MATCHED, match, passing_times, speeds_along_paths

from conftest import tables

POINTS = "id int, latitude double, longitude double"
PLACES = "place_id long, latitude double, longitude double"


def metres(a, b):
    return math.hypot((a[0] - b[0]) * 111000, (a[1] - b[1]) * 85000)


def steps(plan):
    """Each step of a plan that has run, with the number of rows it put out."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return steps(plan.executedPlan())
    if "QueryStage" in plan.nodeName():
        return steps(plan.plan())
    rows = plan.metrics().get("numOutputRows")
    below = [step for i in range(plan.children().size()) for step in steps(plan.children().apply(i))]
    return [(plan.nodeName(), rows.get().value() if rows.isDefined() else 0), *below]


def test_match_is_the_best_of_all_orders_of_legs():
    rng = np.random.default_rng(5)
    for _ in range(30):
        stops, points = rng.normal(size=(5, 2)) * 100, rng.normal(size=(5, 2)) * 100
        stops[2] = stops[1]          # a leg without length
        off, along = match(points, stops)

        def to_leg(p, k):
            a, v = stops[k], stops[k + 1] - stops[k]
            t = np.clip((p - a) @ v / (v @ v), 0, 1) if v @ v else 0.0
            return np.hypot(*(p - a - t * v))
        best = min(sum(to_leg(p, k) ** 2 for p, k in zip(points, legs))
                   for legs in itertools.combinations_with_replacement(range(4), 5))
        assert math.isclose((off ** 2).sum(), best, rel_tol=1e-9)
        assert (along >= 0).all() and (along <= np.hypot(*np.diff(stops, axis=0).T).sum() + 1e-9).all()


def trip(spark, positions, stops):
    start = datetime(2024, 3, 4, 10)
    rows = [(i, 1, start + timedelta(seconds=s), north / 111000, east / 85000) for i, (s, north, east) in enumerate(positions)]
    path = [(k, k + 10, north / 111000, east / 85000) for k, (north, east) in enumerate(stops)]
    return (spark.createDataFrame(rows, "position_id long, trip_id long, timestamp timestamp, latitude double, longitude double"),
            spark.createDataFrame([(1, path)], "trip_id long, path array<struct<stop_order:int,stop_id:long,latitude:double,longitude:double>>"),
            start)


def test_speed_follows_the_bend(spark):
    # 100 m north, then 100 m east; the straight line between the positions is much shorter.
    positions, paths, _ = trip(spark, [(0, 50, 0), (0, 60, 3), (20, 100, 50), (40, 100, 30)], [(0, 0), (100, 0), (100, 100)])
    rows = speeds_along_paths(positions, paths).orderBy("position_id").collect()
    assert np.allclose([r.along_m for r in rows], [50, 60, 150, 130]) and np.allclose([r.off_m for r in rows], [0, 3, 0, 0])
    assert np.allclose([r.speed for r in rows], [0, 0, 3.6 * 90 / 20, 0])


def test_trips_without_a_path(spark):
    positions, paths, start = trip(spark, [(0, 50, 0), (60, 10, 0)], [(0, 0)])
    assert speeds_along_paths(positions, paths).collect() == [] and len(MATCHED.split(", ")) == 6
    assert [(r.stop_id, r.passed_at) for r in passing_times(positions, paths).collect()] == [(10, start + timedelta(seconds=60))]
    assert passing_times(positions.limit(0), paths).collect() == []


def test_passing_times_between_positions_and_at_stands(spark):
    positions, paths, start = trip(spark, [(0, 0, 0), (60, 100, 0), (120, 100, 0), (180, 300, 0)], [(50, 0), (100, 0), (200, 0), (400, 0)])
    got = {r.stop_id: (r.passed_at - start).seconds for r in passing_times(positions, paths).collect()}
    assert got[11] == 60 and got[12] == 150 and got[13] == 180
