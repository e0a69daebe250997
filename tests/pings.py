"""Building small topic tables for tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from fleetlens import schemas


def ping(vid, tmstmp, lat, lon, rt="9", **extra) -> dict:
    d = {"vid": vid, "tmstmp": tmstmp, "lat": lat, "lon": lon, "rt": rt, "rtdir": "Northbound",
         "des": "Terminal 1"}
    d.update(extra)
    return d


def messages(spark, values, start=datetime(2024, 1, 1, 8, 0)):
    """A topic table: one message per value (dicts become JSON text), seq from 1."""
    rows = []
    for i, v in enumerate(values, start=1):
        text = v if isinstance(v, str) or v is None else json.dumps(v)
        key = v.get("vid", "0") if isinstance(v, dict) else "0"
        rows.append((i, start + timedelta(seconds=i), str(key), text))
    return spark.createDataFrame(rows, schemas.PING_MESSAGES)


# The golden trace: repeats, a bad coordinate, a late ping that replaces the
# state, fence corners, afternoon hours and a time with seconds.
GOLDEN = [
    ping("1001", "20240101 08:00", "41.880", "-87.630"),
    ping("1001", "20240101 08:00", "41.880", "-87.630"),
    ping("1001", "20240101 08:01", "41.881", "-87.630"),
    ping("1001", "20240101 08:02", "41.881", "-87.629"),
    ping("1001", "20240101 08:03", "n/a", "-87.629"),
    ping("1001", "20240101 08:04", "41.882", "-87.628"),
    ping("1001", "20240101 08:01", "41.881", "-87.630"),
    ping("1001", "20240101 08:05", "41.885", "-87.630"),
    ping("1002", "20240101 12:59", "41.875", "-87.635", rt="20"),
    ping("1002", "20240101 13:00", "41.874", "-87.635", rt="20"),
    ping("1002", "20240101 13:01", "41.890", "-87.615", rt="20"),
    ping("1002", "20240101 13:02:30", "41.880", "-87.620", rt="20"),
]

# seq -> (speed, inside); seq 5 and 12 are rejected.
GOLDEN_SPEED = {1: (0.0, True), 2: (0.0, True), 3: (6.66, True), 4: (5.1, True),
                6: (4.19, True), 7: (0.0, True), 8: (6.66, True), 9: (0.0, True),
                10: (6.66, False), 11: (147.51, True)}
