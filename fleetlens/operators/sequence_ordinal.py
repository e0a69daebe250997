"""Row numbers and running totals per key in a total order, without a hot task.

Each key's rows are cut into chunks along the order; rows are numbered
inside each (key, chunk) and shifted by the number of the key's rows in its
earlier chunks, taken from a small per-(key, chunk) count table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_ordinal(df: DataFrame, key: list[str], order: list[Column], chunk: Column,
                 alias: str = "ordinal") -> DataFrame:
    """Add ``alias``: 1-based position of each row among its key's rows in ``order``.

    ``chunk`` must never decrease as the order grows, with a null chunk
    after all others. Keys may be empty for one numbering over the whole frame.
    """
    return with_running_total(df, key, order, chunk, F.lit(1), alias)


def with_running_total(df: DataFrame, key: list[str], order: list[Column], chunk: Column,
                       value: Column, alias: str = "running",
                       stage_at: str | None = None) -> DataFrame:
    """Add ``alias``: the sum of ``value`` over the key's rows up to and including this one.

    Sums run per (key, chunk) and are shifted by the key's total over its
    earlier chunks, taken from a small per-(key, chunk) table, so a key with
    a large share of the rows is summed by many tasks. With ``stage_at`` the
    keyed input is written there once, so the two passes do not both recompute it.
    """
    d = df.withColumn("_chunk", chunk).withColumn("_v", value.cast("long"))
    if stage_at:
        d.write.parquet(stage_at)
        d = df.sparkSession.read.parquet(stage_at)
    counts = d.groupBy(*key, "_chunk").agg(F.sum("_v").alias("_n"))
    before = Window.partitionBy(*key).orderBy(F.col("_chunk").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*[F.col(k).alias("_k_" + k) for k in key], F.col("_chunk").alias("_k_chunk"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = [d["_chunk"].eqNullSafe(offsets["_k_chunk"])] + [d[k].eqNullSafe(offsets["_k_" + k])
                                                             for k in key]
    joined = d.join(offsets, cond, "inner").drop("_k_chunk", *["_k_" + k for k in key])
    w = (Window.partitionBy(*key, "_chunk").orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (joined.withColumn(alias, F.col("_offset") + F.sum("_v").over(w))
            .drop("_chunk", "_offset", "_v"))
