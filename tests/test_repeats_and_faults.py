"""Late polls, repeated runs, and stored tables that cannot be read."""

from __future__ import annotations

import glob

import pytest
from fleetlens.plans import jobs, topic
from fleetlens.sources.tables import is_stored
from fleetlens.streaming import jobs as S

from conftest import assert_same_rows, tables

SCALE = tables("sf0.001")


def test_unreadable_table_is_no_empty_table(spark, scratch):
    rows = spark.sql("select timestamp'2024-03-04 10:00:00' time, 'a' route_id, 1.0D avg_speed, date'2024-03-04' event_date")
    S.merge_changes(rows, f"{scratch}/t", ["time", "route_id"], 0)
    assert is_stored(spark, f"{scratch}/t") and not is_stored(spark, f"{scratch}/none")
    files = glob.glob(f"{scratch}/t/*/*.parquet")
    broken = b"not a table"  # made up, to stand for a damaged file
    for name in files:
        open(name, "wb").write(broken)
    with pytest.raises(Exception):
        S.merge_changes(rows, f"{scratch}/t", ["time", "route_id"], 1)
    assert [open(name, "rb").read() for name in files] == [broken] * len(files)


@pytest.mark.parametrize("job", [jobs.history_extend, jobs.history_backfill_dates])
def test_history_jobs_repeat_on_one_location(spark, scratch, job):
    first = job(spark, SCALE, location=f"{scratch}/h").collect()
    assert_same_rows(job(spark, SCALE, location=f"{scratch}/h").collect(), first)


def test_rejects_are_read_from_a_written_table(spark):
    assert topic.ping_rejects(spark, SCALE).inputFiles()
