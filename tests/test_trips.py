"""Trip queries on worked examples, held-out predictions, and the trip status stream."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.plans.reference_sql import reference_sql
from fleetlens.sources.tables import read_stream_table
from fleetlens.streaming import jobs as S

from conftest import assert_same_rows, duckdb_rows, tables
from test_streaming import reveal, staged_source


def written(spark, folder, calls):
    """A folder with ``calls`` (call, trip, stop, planned, logged) at stops 1 (downtown) and 2."""
    time = lambda c: F.to_timestamp(F.concat(F.lit("2024-03-"), F.col(c)))
    rows = spark.createDataFrame(calls, "call_id long, trip_id long, stop_id long, planned string, logged string")
    rows.select("call_id", "trip_id", F.lit("v").alias("vehicle_id"), "stop_id", time("planned").alias("scheduled_at"),
                time("logged").alias("arrived_at")).write.parquet(f"{folder}/stop_calls.parquet")
    spark.createDataFrame([(1, "9", "N", 1, "A", 41.88, -87.62), (2, "9", "N", 2, "B", 41.90, -87.62)],
                          schemas.STOPS).write.parquet(f"{folder}/stops.parquet")
    return folder


def mean_errors(rows, plain):
    """Mean absolute error of ``rows.predicted`` and of ``plain``, against ``rows.actual``, in seconds."""
    return rows.agg(F.avg(F.abs(F.col("predicted") - F.col("actual"))), F.avg(F.abs(plain - F.col("actual")))).first()


@pytest.mark.parametrize("ahead", ["positions", "calls"])
def test_trip_status_stream_in_any_split(spark, scratch, ahead):
    folder = tables("sf0.001")
    landed = {"positions": staged_source(spark, scratch, "trip_positions", "position_id"),
              "calls": staged_source(spark, scratch, "stop_calls", "call_id")}
    for upto in (2, 4):
        for side, (landing, paths) in landed.items():
            # The later files land first, and one side is ahead of the other.
            reveal(paths[::-1], landing, 4 if side == ahead else upto)
        source = lambda side, name: read_stream_table(spark, landed[side][0], name, 1, "*.parquet")
        query = S.trip_status(source("positions", "trip_positions"), source("calls", "stop_calls"),
                              f"{scratch}/out", f"{scratch}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
    got = spark.read.parquet(f"{scratch}/out").drop("trips")
    assert_same_rows(got.collect(), duckdb_rows(folder, reference_sql()["stream_trip_status"]))
