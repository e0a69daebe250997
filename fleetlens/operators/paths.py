"""Positions of a trip matched to the path through its stops."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import config

MATCHED = ("position_id long, trip_id long, timestamp timestamp, off_m double, along_m double, speed double")
PASSED = "trip_id long, stop_id long, passed_at timestamp"


def trip_paths(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """The distinct known stops of each trip in travel order, as an array ``path``."""
    known = calls.select("trip_id", "stop_id").distinct().join(stops, "stop_id")
    stop = F.struct("stop_order", "stop_id", "latitude", "longitude")
    return known.groupBy("trip_id").agg(F.sort_array(F.collect_list(stop)).alias("path"))


def metres(latitude, longitude) -> np.ndarray:
    """Places on the flat map that distances use, as rows of (north, east) in metres."""
    return np.column_stack([np.asarray(latitude, float) * config.METRES_PER_DEGREE_LAT,
                            np.asarray(longitude, float) * config.METRES_PER_DEGREE_LON])


def match(points: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distance to the path and distance along it for points in travel order.

    Every point goes to the nearest point of one leg between two stops, never
    to an earlier leg than the point before it, so that the sum of squared
    distances is the smallest possible. The best sums for each last leg are
    carried from point to point; the legs are then read off backwards.
    """
    start, leg = stops[:-1], np.diff(stops, axis=0)
    length = np.hypot(*leg.T)
    before = np.concatenate([[0.0], np.cumsum(length)[:-1]])
    share = np.einsum("nmk,mk->nm", points[:, None] - start, leg) / np.where(length > 0, length ** 2, 1.0)
    share = np.clip(share, 0.0, 1.0)
    off = np.hypot(*np.moveaxis(points[:, None] - (start + share[..., None] * leg), 2, 0))

    legs, came_from, best = np.arange(len(leg)), [], off[0] ** 2
    for squares in off[1:] ** 2:
        least = np.minimum.accumulate(best)
        came_from.append(np.maximum.accumulate(np.where(best == least, legs, 0)))
        best = least + squares
    chosen = [int(best.argmin())]
    for previous in reversed(came_from):
        chosen.append(int(previous[chosen[-1]]))
    chosen = np.array(chosen[::-1])
    rows = np.arange(len(points))
    return off[rows, chosen], (before + share * length)[rows, chosen]


def in_order(positions: pa.Table, path: pa.Table) -> tuple[pa.Table, np.ndarray, list[dict], np.ndarray]:
    """A trip's positions by time, their places, its stops and theirs."""
    positions = positions.sort_by([("timestamp", "ascending"), ("position_id", "ascending")])
    stops = path["path"][0].as_py() if path.num_rows else []
    return (positions, metres(positions["latitude"], positions["longitude"]), stops,
            metres([s["latitude"] for s in stops], [s["longitude"] for s in stops]))


def speeds_along_paths(positions: DataFrame, paths: DataFrame) -> DataFrame:
    """Each position's place on its trip's path, and its speed along it since the position before.

    Positions need both coordinates. A trip is one run of a vehicle, so its
    positions are few and are matched together. Trips with fewer than two
    stops have no path and give no rows.
    """
    def matched(positions: pa.Table, path: pa.Table) -> pa.Table:
        positions, points, stops, places = in_order(positions, path)
        if not len(points) or len(stops) < 2:
            positions, off, along, speed = positions.slice(0, 0), [], [], []
        else:
            off, along = match(points, places)
            seconds = np.diff(positions["timestamp"].cast(pa.int64()).to_numpy()) / 1e6
            gone = np.diff(along)
            moved = (seconds > 0) & (gone > 0)
            speed = np.concatenate([[0.0], np.where(moved, 3.6 * gone / np.where(moved, seconds, 1.0), 0.0)])
        return pa.table([*(positions[c] for c in ("position_id", "trip_id", "timestamp")),
                         *(pa.array(c, pa.float64()) for c in (off, along, speed))],
                        ["position_id", "trip_id", "timestamp", "off_m", "along_m", "speed"])

    columns = ("position_id", "trip_id", "timestamp", "latitude", "longitude")
    return (positions.select(*columns).groupBy("trip_id").cogroup(paths.groupBy("trip_id"))
            .applyInArrow(matched, MATCHED))


def passing_times(positions: DataFrame, paths: DataFrame) -> DataFrame:
    """When each trip reached each of its stops, judged by its positions alone.

    The vehicle is taken to move steadily between two positions. A stop before
    the first position or behind the last gets that position's time.
    """
    def passed(positions: pa.Table, path: pa.Table) -> pa.Table:
        positions, points, stops, places = in_order(positions, path)
        times = positions["timestamp"].cast(pa.int64()).to_numpy()
        if not len(points) or not stops:
            stops, at = [], []
        elif len(stops) == 1:
            at = [times[np.hypot(*(points - places[0]).T).argmin()]]
        else:
            _, along = match(points, places)
            reached = np.maximum.accumulate(along)
            new = np.concatenate([[True], np.diff(reached) > 0])
            stop_along = np.concatenate([[0.0], np.cumsum(np.hypot(*np.diff(places, axis=0).T))])
            # Where a vehicle stands still, it leaves at the last position there.
            last = np.concatenate([np.flatnonzero(new)[1:] - 1, [len(new) - 1]])
            at = passing(stop_along, reached[new], times[new], times[last])
        trip = path["trip_id"][0].as_py() if stops else None
        return pa.table([pa.array([trip] * len(stops), pa.int64()), pa.array([s["stop_id"] for s in stops], pa.int64()),
                         pa.array(np.asarray(at, np.int64)).cast(pa.timestamp("us", "UTC"))], ["trip_id", "stop_id", "passed_at"])

    columns = ("position_id", "trip_id", "timestamp", "latitude", "longitude")
    return (positions.select(*columns).groupBy("trip_id").cogroup(paths.groupBy("trip_id"))
            .applyInArrow(passed, PASSED))


def passing(stops: np.ndarray, reached: np.ndarray, came: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Time at each distance of ``stops``, between the places ``reached`` with times of coming and leaving."""
    after = np.clip(np.searchsorted(reached, stops), 0, len(reached) - 1)
    before = np.maximum(after - 1, 0)
    way = reached[after] - reached[before]
    share = np.clip(np.where(way > 0, (stops - reached[before]) / np.where(way > 0, way, 1.0), 1.0), 0.0, 1.0)
    start = np.where(after > before, left[before], came[after])
    return start + (share * (came[after] - start)).astype(np.int64)
