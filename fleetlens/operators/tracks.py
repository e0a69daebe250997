"""Track lines with few points: no dropped row is far from the line, and no kept row could go.

1. Each track is cut into parts of ``part_rows`` rows that share their border
   row, and every part is thinned in one task by trying each row in turn.
2. Border rows were kept whether needed or not. In rounds over all tracks,
   open rows (borders at first) are dropped if the line without them is still
   near every row between their neighbours. A dropped row opens its two
   neighbours, whose lines have changed. Of neighbouring open rows only one
   is tried at a time. It ends when no open row is left.

The second step joins and aggregates single rows, so a vehicle that stands
still for millions of rows is no task of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import config
from fleetlens.operators.sequence import floor_div, with_previous
from fleetlens.operators.sequence_ordinal import with_ordinal
from fleetlens.plans.jobs import stage

POINT = ("n", "id", "at", "latitude", "longitude")
KEPT = "vehicle_id string, n long, id long, at long, latitude double, longitude double, open boolean"


def _thin_part(metres: float, part_rows: int, lat_metres: float, lon_metres: float):
    """Thin one part of a track between its first and last row, as a closure that ships to workers by value."""
    def run(pdf):
        import numpy as np
        pdf = pdf.sort_values("n").reset_index(drop=True)
        y, x = pdf["latitude"].to_numpy() * lat_metres, pdf["longitude"].to_numpy() * lon_metres
        size = len(pdf)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))

        def near(a: int, b: int) -> bool:
            dx, dy, px, py = x[b] - x[a], y[b] - y[a], x[a + 1:b] - x[a], y[a + 1:b] - y[a]
            length = dx * dx + dy * dy
            along = np.clip((px * dx + py * dy) / length, 0.0, 1.0) if length else 0.0
            return bool(np.all(np.hypot(px - along * dx, py - along * dy) <= metres))

        i = 1
        while i < size - 1:
            a, b = before[i], after[i]
            if near(a, b):
                after[a], before[b] = b, a
                i = a or b  # the line after row a has changed: try it again
            else:
                i = b
        kept, i = [], 0
        while i < size:
            kept.append(i)
            i = after[i]
        out = pdf.iloc[kept].copy()
        border = (out["n"] - 1) % part_rows == 0
        out["open"] = border & (out["n"] > 1)
        # A border row comes with the part that it begins.
        shared = border & (out["n"] > pdf["part"].iloc[0] * part_rows + 1)
        return out.loc[~shared, ["vehicle_id", "n", "id", "at", "latitude", "longitude", "open"]]
    return run


def segment_distance_m(row: str, a: str, b: str) -> Column:
    """Flat distance in metres of a row's point from the straight line between the points ``a`` and ``b``."""
    def offset(p: str) -> tuple[Column, Column]:
        return ((F.col(f"{p}.longitude") - F.col(f"{a}.longitude")) * config.METRES_PER_DEGREE_LON,
                (F.col(f"{p}.latitude") - F.col(f"{a}.latitude")) * config.METRES_PER_DEGREE_LAT)
    (px, py), (dx, dy) = offset(row), offset(b)
    length = dx * dx + dy * dy
    along = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (px * dx + py * dy) / length))).otherwise(0.0)
    return F.hypot(px - along * dx, py - along * dy)


def _tries(kept: DataFrame, turn: int) -> DataFrame:
    """Open rows with both neighbours; ``chosen`` marks those to try now, never two neighbours."""
    point = F.struct("n", "latitude", "longitude", "open")
    linked = with_previous(kept, "vehicle_id", "n", ["latitude", "longitude", "open"],
                           floor_div(F.col("n"), config.SEQUENCE_CHUNK_ROWS)).where("_prev is not null")
    following = linked.select("vehicle_id", F.col("_prev.n").alias("n"), point.alias("_next"))
    toss = lambda n: F.xxhash64(F.col(n), F.lit(turn)) % 2 == 0
    follows = F.col("_prev.open") & ~(toss("n") & ~toss("_prev.n"))
    leads = ~F.col("_prev.open") & F.col("_next.open") & toss("_next.n") & ~toss("n")
    return linked.where("open").join(following, ["vehicle_id", "n"]).select(
        "vehicle_id", "n", "_prev", "_next", (~follows & ~leads).alias("chosen"))


def simplified(positions: DataFrame, metres: float = 25.0, part_rows: int = 4096) -> DataFrame:
    """The rows of each vehicle's track that a line within ``metres`` of every row needs.

    ``positions`` has ``vehicle_id, id, timestamp, latitude, longitude``; rows
    without a time or place are left out. A track runs by time, then id, and
    keeps its first and last row. ``point_no`` numbers the kept rows from 1.
    """
    located = positions.select("vehicle_id", "id", "timestamp", "latitude", "longitude").dropna(
        subset=["timestamp", "latitude", "longitude"])
    numbered = with_ordinal(located, ["vehicle_id"], [F.col("timestamp"), F.col("id")],
                            F.floor(F.unix_seconds("timestamp") / F.lit(3600)), alias="n")
    part = lambda n: floor_div(F.col(n) - 1, part_rows)
    track = stage(numbered.select("vehicle_id", F.col("n").cast("long").alias("n"), "id",
                                  F.unix_micros("timestamp").alias("at"), "latitude", "longitude"), "tracks")
    border = (F.col("n") > 1) & ((F.col("n") - 1) % part_rows == 0)
    parts = track.withColumn("part", F.explode(F.when(border, F.array(part("n") - 1, part("n"))).otherwise(F.array(part("n")))))
    thin = _thin_part(metres, part_rows, config.METRES_PER_DEGREE_LAT, config.METRES_PER_DEGREE_LON)
    kept = stage(parts.groupBy("vehicle_id", "part").applyInPandas(thin, KEPT), "kept-points")

    turn = 0
    while not kept.where("open").isEmpty():
        tries = stage(_tries(kept, turn), "tries")
        if tries.isEmpty():
            break  # only ends of tracks are open
        between = tries.where("chosen").withColumn("part", F.explode(F.sequence(part("_prev.n"), part("_next.n"))))
        rows = track.select("vehicle_id", part("n").alias("part"), F.struct("n", "latitude", "longitude").alias("_row"))
        far = F.max(segment_distance_m("_row", "_prev", "_next"))
        tried = stage(between.join(rows, ["vehicle_id", "part"])
                      .where("_row.n > _prev.n and _row.n < _next.n")
                      .groupBy("vehicle_id", "n", F.col("_prev.n").alias("a"), F.col("_next.n").alias("b"))
                      .agg((far <= metres).alias("needless")), "tried")
        ends = tried.where("needless").select("vehicle_id", F.explode(F.array("a", "b")).alias("n")).distinct()
        changes = (tried.select("vehicle_id", "n", "needless", F.lit(False).alias("_open"))
                   .unionByName(ends.select("*", F.lit(False).alias("needless"), F.lit(True).alias("_open"))))
        kept = stage(kept.join(changes, ["vehicle_id", "n"], "left").where("not coalesce(needless, false)")
                     .select("vehicle_id", *POINT, F.coalesce("_open", "open").alias("open")), "kept-points")
        turn += 1

    points = with_ordinal(kept, ["vehicle_id"], [F.col("n")], floor_div(F.col("n"), config.SEQUENCE_CHUNK_ROWS), alias="point_no")
    return points.select("vehicle_id", F.col("point_no").cast("long").alias("point_no"), "id",
                         F.timestamp_micros("at").alias("timestamp"), "latitude", "longitude")
