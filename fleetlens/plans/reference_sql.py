"""DuckDB SQL stating what some queries return, one ``<query>.sql`` file per query.

The SQL reads views named after the input tables and is used to check the
Spark queries on the same tables.
"""

from __future__ import annotations

from pathlib import Path

from fleetlens.plans.topic_sql import TOPIC_SQL

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to its SQL text: the ``.sql`` files and the topic and feed constants."""
    out = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    out.update(TOPIC_SQL)
    # The streamed route speed ends equal to the dashboard query over the whole history.
    out["stream_route_speed"] = out["avg_speed_per_route"]
    return out
