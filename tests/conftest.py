"""Shared fixtures: one local Spark session, the test-data folders, DuckDB comparisons."""

from __future__ import annotations

import math
import os
import tempfile
import time
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    """Folder of the project's tables at one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``)."""
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    from fleetlens.session import build_session
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "local[4]", app_name="fleetlens-tests", shuffle_partitions=4,
        extra={"spark.checkpoint.dir": scratch, "spark.ui.showConsoleProgress": "false",
               "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        elif isinstance(v, (datetime, date)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, repr(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            if math.isnan(a) or math.isnan(b):
                return math.isnan(a) and math.isnan(b)
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def assert_same_rows(actual, expected, ordered: bool = False):
    """Compare two row collections as multisets (or in order), doubles to 1e-9."""
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        assert all(_close(p, q) for p, q in zip(x, y)), f"row {i}: {x} != {y}"


def duckdb_rows(folder: str, sql: str):
    """Run DuckDB SQL over views named after the Parquet tables in ``folder``."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con.execute(sql).fetchall()
