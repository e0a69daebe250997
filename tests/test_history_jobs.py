"""History storage and maintenance jobs: lossless, pruned, repeatable."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import history as H
from fleetlens.plans import history, jobs
from fleetlens.sources.tables import read_table

from conftest import assert_same_rows, tables

SCALE = tables("sf0.01")
COLS = list(schemas.HISTORY_COLUMNS)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_partitioned_write_is_lossless_and_ranges_prune(spark, scratch):
    out = history.history_write_partitioned(spark, tables("odd"), location=f"{scratch}/h")
    src = read_table(spark, tables("odd"), "bus_history")
    assert_same_rows(out.select(*COLS).collect(), src.collect())
    nulls = out.where(F.col("timestamp").isNull())
    assert nulls.where(F.col("event_date").isNotNull()).count() == 0
    start, end = "2024-03-02 06:00:00", "2024-03-02 18:00:00"
    scan = H.scan_range(spark, f"{scratch}/h", start, end)
    want = src.where(F.col("timestamp").between(F.lit(start).cast("timestamp"),
                                                F.lit(end).cast("timestamp")))
    assert_same_rows(scan.collect(), want.collect())
    text = plan_text(scan)
    assert "PartitionFilters: [isnotnull(event_date" in text
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text


def test_overwrite_replaces_only_written_dates(spark, scratch):
    path = f"{scratch}/h"
    src = read_table(spark, SCALE, "bus_history")
    H.write_by_date(src, path)
    one_day = src.where(F.to_date("timestamp") == F.lit("2024-03-02")).limit(5)
    H.write_by_date(one_day, path, mode="overwrite")
    back = H.read_by_date(spark, path)
    assert back.where(F.col("event_date") == F.lit("2024-03-02")).count() == 5
    others = src.where(F.to_date("timestamp") != F.lit("2024-03-02"))
    assert back.where(F.col("event_date") != F.lit("2024-03-02")).count() == others.count()


def test_box_lookup_equals_filter_and_skips_files(spark, scratch):
    box = dict(lat_min=41.88, lat_max=41.89, lon_min=-87.64, lon_max=-87.62)
    got = history.history_bbox_lookup(spark, SCALE, location=f"{scratch}/z", **box)
    src = read_table(spark, SCALE, "bus_history")
    want = src.where(F.col("latitude").between(41.88, 41.89) & F.col("longitude").between(-87.64, -87.62))
    assert_same_rows(got.collect(), want.collect())
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), GreaterThanOrEqual(latitude" \
        in plan_text(got)
    again = history.history_bbox_lookup(spark, SCALE, location=f"{scratch}/z", **box)
    assert_same_rows(again.collect(), want.collect())


def test_extend_appends_once(spark, scratch):
    path = f"{scratch}/ext"
    out = jobs.history_extend(spark, SCALE, location=path)
    archive = read_table(spark, SCALE, "bus_history")
    topic_rows = jobs.topic_history(spark, SCALE)
    assert out.count() == archive.count() + topic_rows.count()
    assert out.select("id").distinct().count() == out.count()
    jobs.extend_history(archive, topic_rows, path)
    again = H.read_by_date(spark, path)
    assert again.count() == out.count()
    kept = out.join(archive.select("id"), "id", "left_semi").select(*COLS)
    assert_same_rows(kept.collect(), archive.collect())
    appended = out.join(archive.select("id"), "id", "left_anti").drop("id")
    assert_same_rows(appended.collect(), topic_rows.drop("id").collect())


def test_backfill_replaces_chosen_dates_and_repeats(spark, scratch):
    path = f"{scratch}/bf"
    chosen = ["2024-03-03", "2024-03-04"]
    jobs.history_backfill_dates(spark, SCALE, dates=chosen, location=path)
    archive = read_table(spark, SCALE, "bus_history")
    topic_rows = jobs.topic_history(spark, SCALE)
    first = H.read_by_date(spark, path).select(*COLS).collect()
    jobs.backfill_dates(archive, topic_rows, path, chosen)
    second = H.read_by_date(spark, path).select(*COLS).collect()
    assert_same_rows(first, second)
    days = [date(2024, 3, 3), date(2024, 3, 4)]
    stored = spark.createDataFrame(first, schemas.BUS_HISTORY)
    kept = archive.where(~F.to_date("timestamp").isin(days) | F.col("timestamp").isNull())
    rebuilt = topic_rows.where(F.to_date("timestamp").isin(days))
    assert stored.count() == kept.count() + rebuilt.count()
    assert stored.select("id").distinct().count() == stored.count()
    assert_same_rows(stored.where(F.to_date("timestamp").isin(days)).drop("id").collect(),
                     rebuilt.drop("id").collect())


def test_dedup_counts_copies(spark, scratch):
    out = history.history_dedup(spark, tables("odd"), location=f"{scratch}/d")
    src = read_table(spark, tables("odd"), "bus_history")
    assert out.agg(F.sum("copies")).first()[0] == src.count()
    assert out.select("id").distinct().count() == out.count()


def test_backfill_empties_chosen_dates_without_topic_rows(spark, scratch):
    path = f"{scratch}/bf2"
    out = jobs.history_backfill_dates(spark, SCALE, dates=["2024-03-02"], location=path)
    archive = read_table(spark, SCALE, "bus_history")
    assert out.where(F.to_date("timestamp") == F.lit("2024-03-02")).count() == 0
    keep = archive.where(~(F.to_date("timestamp") == F.lit("2024-03-02")) | F.col("timestamp").isNull())
    assert_same_rows(out.collect(), keep.collect())
