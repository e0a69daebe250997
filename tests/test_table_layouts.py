"""Streams read a table alike whether it is one file or a folder of files."""

from __future__ import annotations

import json
import os
import shutil
from datetime import datetime, timedelta

import pytest

from fleetlens import schemas
from fleetlens.plans import streams

from conftest import assert_same_rows
from pings import GOLDEN, messages, ping

STREAMS = [
    "stream_feed_to_topic",
    "stream_landed_feed_to_history",
    "stream_service_periods",
    "stream_process_ping_topic",
    "stream_poll_counts",
    "stream_reject_rate",
    "stream_route_speed",
    "stream_rejects",
    "stream_silent_vehicles",
    "stream_trip_status",
    "stream_vehicle_flatten",
    "stream_vehicle_speed",
    "stream_weather_enrich",
]


@pytest.fixture(scope="module")
def layouts(spark, tmp_path_factory):
    """The same made-up tables in a folder where each is one file, and in one where each is a folder of files."""
    start = datetime(2024, 1, 1, 8)
    at = lambda minutes: start + timedelta(minutes=minutes)
    later = messages(spark, [ping("1003", "20240101 09:00", "41.880", "-87.630")], at(60)).selectExpr(
        "seq + 100 as seq", "broker_ts", "key", "value")
    polls = [(i, at(i), 200, json.dumps({"bustime-response": {"vehicle": GOLDEN[i:i + 3]}})) for i in range(6)]
    weather = [(at(20 * i - 20), 200, json.dumps({"weather": [{"main": "Rain"}], "main": {"temp": 4.0 + i}, "wind": {"speed": 3.5}}))
               for i in range(3)]
    stored = [(i, "1001", "9", "Northbound", at(i), 41.88, -87.63, None, float(i), False, "Rain", 4.0) for i in range(8)]
    data = {
        "ping_messages": messages(spark, GOLDEN).union(later),
        "vehicle_responses": spark.createDataFrame(polls, schemas.VEHICLE_RESPONSES),
        "weather_responses": spark.createDataFrame(weather, schemas.WEATHER_RESPONSES),
        "bus_history": spark.createDataFrame(stored, schemas.BUS_HISTORY),
        "trip_positions": spark.createDataFrame([(i, i % 3, "1001", at(i), 41.88, -87.63) for i in range(9)], schemas.TRIP_POSITIONS),
        "stop_calls": spark.createDataFrame([(i, i % 3, "1001", i, at(i), at(i + 1)) for i in range(9)], schemas.STOP_CALLS),
    }
    one, many = (str(tmp_path_factory.mktemp(name)) for name in ("one", "many"))
    for name, df in data.items():
        df.repartition(2).write.parquet(f"{many}/{name}.parquet")
        whole = str(tmp_path_factory.mktemp("whole"))
        df.coalesce(1).write.mode("overwrite").parquet(whole)
        part = next(f for f in os.listdir(whole) if f.endswith(".parquet"))
        shutil.copyfile(f"{whole}/{part}", f"{one}/{name}.parquet")
    return one, many


@pytest.mark.parametrize("name", STREAMS)
def test_stream_reads_a_folder_of_files(spark, layouts, name):
    one, many = (getattr(streams, name)(spark, folder).collect() for folder in layouts)
    assert one
    assert_same_rows(many, one)
