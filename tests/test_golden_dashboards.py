"""Dashboard queries and poll handling on small built inputs with known answers."""

from __future__ import annotations

import json
import os
from datetime import datetime

from pyspark.sql import functions as F
from fleetlens.operators.history import history_rows
from fleetlens.operators.motion import vehicle_motion
from fleetlens.operators.validate import classify_pings, valid_pings
from fleetlens.plans import history
from fleetlens.sources.topic import decode_pings

from pings import GOLDEN, messages, ping


def golden_tables(spark, folder):
    """A tables folder whose history is the golden trace processed by the pipeline."""
    rows = history_rows(vehicle_motion(valid_pings(classify_pings(decode_pings(messages(spark, GOLDEN))))))
    rows.coalesce(1).write.parquet(f"{folder}/tmp")
    part = [f for f in os.listdir(f"{folder}/tmp") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/tmp/{part}", f"{folder}/bus_history.parquet")
    return folder


def test_route_speed_buckets_over_the_day(spark, scratch):
    folder = golden_tables(spark, scratch)
    got = [(r.time, r.route_id, round(r.avg_speed, 6)) for r in
           history.avg_speed_per_route(spark, folder, "2024-01-01 00:00:00", "2024-01-01 23:59:59").collect()]
    assert got == [(datetime(2024, 1, 1, 8, 0), "9", 2.658333), (datetime(2024, 1, 1, 8, 5), "9", 6.66),
                   (datetime(2024, 1, 1, 12, 55), "20", 0.0), (datetime(2024, 1, 1, 13, 0), "20", 77.085)]


def test_live_map_window(spark, scratch):
    folder = golden_tables(spark, scratch)
    rows = history.live_bus_map(spark, folder, "2024-01-01 08:00:00", "2024-01-01 08:05:00",
                                as_of="2024-01-01 08:05:00").collect()
    times = [r.time for r in rows]
    assert times == sorted(times, reverse=True)
    geoms = {r.id: r.geom for r in spark.read.parquet(f"{folder}/bus_history.parquet").collect()}
    assert geoms[1] == "SRID=4326;POINT(-87.630 41.880)"
    ids = sorted(r.id for r in spark.read.parquet(f"{folder}/bus_history.parquet")
                 .where(F.col("timestamp") > F.lit("2024-01-01 08:00:00").cast("timestamp"))
                 .where(F.col("timestamp") <= F.lit("2024-01-01 08:05:00").cast("timestamp")).collect())
    assert ids == [3, 4, 6, 7, 8] and len(rows) == 5


def test_null_weather_gets_defaults(spark):
    v = valid_pings(classify_pings(decode_pings(messages(spark, [ping("1", "20240101 08:00", "1", "1",
                                                                        weather=None)]))))
    row = v.first()
    assert (row.weather_condition, row.temperature) == ("Unknown", 0.0)
