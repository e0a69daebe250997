"""Writers to external stores: a relational table over JDBC and a key-value store.

Neither store is bundled. The functions only use Spark's JDBC writer and
``foreachPartition``; the caller supplies the connection URL or a client
factory reachable from every executor.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 200, writers: int | None = None) -> None:
    """Append ``rows`` to a relational table, ``batch_size`` statements per round trip.

    Each task writes its partition over one connection; a failed task is
    retried by Spark (``spark.task.maxFailures``), so delivery is at least
    once. ``writers`` caps concurrent connections by coalescing first.
    """
    df = rows.coalesce(int(writers)) if writers else rows
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", int(batch_size)).mode("append"))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def publish_key_values(entries: DataFrame, make_client: Callable[[], Any],
                       key_col: str = "key", fields_col: str = "fields",
                       ttl_col: str = "ttl_s") -> None:
    """Write every entry to a key-value store, with its time to live.

    ``entries`` has one row per key with a map of text fields and a time to
    live in seconds (the form ``live_view_export`` produces). Each partition
    opens one client from ``make_client`` and calls
    ``client.put(key, fields, ttl_seconds)`` per row, then
    ``client.close()`` if the client has one. Writes replace the key's
    fields and restart its expiry, so re-running a partition is harmless.
    """
    def write_partition(rows):
        client = make_client()
        try:
            for row in rows:
                client.put(row[key_col], dict(row[fields_col] or {}), int(row[ttl_col]))
        finally:
            close = getattr(client, "close", None)
            if close is not None:
                close()

    entries.select(key_col, fields_col, ttl_col).foreachPartition(write_partition)
