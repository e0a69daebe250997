"""Simplified tracks stay near every position, with no point too many."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from fleetlens.operators.tracks import simplified
from fleetlens.plans import history
from fleetlens.sources.tables import read_table

from conftest import tables

SCHEMA = "vehicle_id string, id long, timestamp timestamp, latitude double, longitude double"


def farthest(rows, a, b):
    """Largest distance in metres of the rows between two places of a track from the line between these."""
    xy = [(r.longitude * 85000, r.latitude * 111000) for r in rows[a:b + 1]]
    (x1, y1), (x2, y2) = xy[0], xy[-1]
    length, worst = (x2 - x1) ** 2 + (y2 - y1) ** 2, 0.0
    for x, y in xy[1:-1]:
        t = min(1.0, max(0.0, ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / length)) if length else 0.0
        worst = max(worst, math.hypot(x - x1 - t * (x2 - x1), y - y1 - t * (y2 - y1)))
    return worst


def check(positions, found, metres=25.0):
    tracks = {}
    for r in positions:
        if None not in (r.timestamp, r.latitude, r.longitude):
            tracks.setdefault(r.vehicle_id, []).append(r)
    lines = {}
    for p in sorted(found, key=lambda p: (p.vehicle_id, p.point_no)):
        lines.setdefault(p.vehicle_id, []).append(p)
    assert set(lines) == set(tracks)
    for vehicle, rows in tracks.items():
        rows.sort(key=lambda r: (r.timestamp, r.id))
        place = {r.id: i for i, r in enumerate(rows)}
        line = lines[vehicle]
        at = [place[p.id] for p in line]
        assert [p.point_no for p in line] == list(range(1, len(line) + 1))
        assert all((p.timestamp, p.latitude, p.longitude) == (rows[i].timestamp, rows[i].latitude, rows[i].longitude)
                   for p, i in zip(line, at))
        assert at == sorted(set(at)) and (at[0], at[-1]) == (0, len(rows) - 1)
        assert all(farthest(rows, a, b) <= metres + 1e-6 for a, b in zip(at, at[1:]))
        assert all(farthest(rows, a, b) > metres - 1e-6 for a, b in zip(at, at[2:]))


def test_tracks_cut_into_small_parts(spark):
    rng, rows = random.Random(3), []

    def track(vehicle, places):
        for i, (lat, lon) in enumerate(places):
            rows.append((vehicle, len(rows), datetime(2024, 3, 2) + timedelta(seconds=20 * (i // 2)), lat, lon))

    track("parked", [(41.88, -87.63)] * 60)
    track("straight", [(41.88 + i * 1e-4, -87.63) for i in range(50)])
    track("turning", [(41.88 + 0.002 * math.sin(i / 9), -87.63 + i * 2e-4) for i in range(90)])
    track("single", [(41.9, -87.6)])
    track("border", [(41.9 + i % 2, -87.6) for i in range(8)])
    lat, lon, walk = 41.88, -87.63, []
    for _ in range(150):
        lat, lon = lat + rng.gauss(0, 1.5e-4), lon + rng.gauss(0, 1.5e-4)
        walk.append((lat, lon))
    track("wandering", walk)
    rows.append(("unplaced", 9000, datetime(2024, 3, 2), None, 1.0))
    rows.append(("wandering", 9001, None, 41.0, -87.0))
    df = spark.createDataFrame(rows, SCHEMA)
    found = simplified(df, part_rows=7).collect()
    check(df.collect(), found)
    assert sum(p.vehicle_id in ("parked", "straight") for p in found) == 4


def test_no_positions_give_no_tracks(spark):
    assert simplified(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tracks_of_the_stored_history(spark, scale):
    rows = read_table(spark, tables(scale), "bus_history").collect()
    check(rows, history.simplified_tracks(spark, tables(scale)).collect())
