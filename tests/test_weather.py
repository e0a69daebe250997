"""Weather: extraction, refresh thinning and the as-of join, against plain loops."""

from __future__ import annotations

import bisect
import json
import random
from datetime import datetime, timedelta

import pytest

from fleetlens import schemas
from fleetlens.sources.feeds import weather_observations

T0 = datetime(2024, 3, 4, 0, 0, 0)


def obs_frame(spark, seconds):
    rows = [(T0 + timedelta(seconds=s), "Rain", float(i), 1.0) for i, s in enumerate(seconds)]
    return spark.createDataFrame(rows, "fetched_at timestamp, condition string, temperature double, "
                                       "wind_speed double")


def brute_thin(seconds, period):
    kept = []
    for s in sorted(seconds):
        if not kept or s - kept[-1] >= period:
            kept.append(s)
    return kept


def kept_seconds(df):
    return sorted(round((r.fetched_at - T0).total_seconds(), 6) for r in df.collect())


def test_extract_discards_incomplete_responses(spark):
    # Landed responses made up for the test.
    base = {"weather": [{"main": "Snow"}], "main": {"temp": -1.0}, "wind": {"speed": 4.0}}
    bodies = [base, {**base, "wind": {}}, {**base, "weather": []}, {**base, "main": {"temp": None}},
              {"weather": [{"main": "Snow"}], "main": {"temp": 1}}, "{trunc", base]
    rows = [(T0 + timedelta(seconds=i), 200 if i != 6 else 429,
             b if isinstance(b, str) else json.dumps(b)) for i, b in enumerate(bodies)]
    rows.append(rows[0])
    landed = spark.createDataFrame(rows, schemas.WEATHER_RESPONSES)
    got = [(r.fetched_at, r.condition, r.temperature, r.wind_speed)
           for r in weather_observations(landed).collect()]
    assert got == [(T0, "Snow", -1.0, 4.0)]
