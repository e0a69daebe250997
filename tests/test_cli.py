"""The command line lists every query and runs one with parameters."""

from __future__ import annotations

from fleetlens.__main__ import main
from fleetlens.plans.catalog import QUERIES

from conftest import tables


def test_list(capsys):
    assert main(["list"]) == 0
    names = [line.split(":")[0] for line in capsys.readouterr().out.splitlines()]
    assert names == sorted(QUERIES)


def test_run_writes_output(spark, scratch):
    out = f"{scratch}/q"
    assert main(["run", "avg_speed_per_route", tables("sf0.001"), "--output", out,
                 "--param", "start=2024-03-02 00:00:00", "--param", "end=2024-03-02 12:00:00"],
                spark=spark) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and all(r.time.day == 2 and r.time.hour <= 12 for r in rows)
