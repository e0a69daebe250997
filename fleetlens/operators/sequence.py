"""Previous row per key in a total order, without putting a hot key in one task.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; a vehicle sending a third of the topic would then be one task over
a third of the data. Here each key's rows are cut into chunks along the
order (``chunk`` must never decrease as the order grows, and a chunk holds a
bounded number of rows). The lag runs per (key, chunk), and the first row of
a chunk takes the last row of the key's previous non-empty chunk, found from
a per-(key, chunk) aggregate that is small.

The keyed input is written once to a table under the shared folder and both
branches read that table, so the upstream work (decoding, validation) runs once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import temporary_location


def floor_div(col: Column, n: int) -> Column:
    """Exact floor division of a long column by a positive integer, over the whole long range."""
    return F.floor(col.cast("decimal(20,0)") / F.lit(int(n)).cast("decimal(20,0)")).cast("long")


def with_previous(df: DataFrame, key: str, order: str, carry: list[str],
                  chunk: Column, alias: str = "_prev") -> DataFrame:
    """Add ``alias``: a struct of ``order`` and ``carry`` from the key's previous row.

    The previous row is the row of the same ``key`` with the largest smaller
    ``order``; the struct is null for a key's first row. ``order`` must be
    unique within a key.
    """
    row = F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in carry])
    spark = df.sparkSession
    path = temporary_location(spark, "sequence")
    df.withColumn("_chunk", chunk).write.parquet(path)
    d = spark.read.parquet(path)

    tails = (d.groupBy(key, "_chunk").agg(F.max_by(row, F.col(order)).alias("_tail")))
    carried = (tails
               .select(key, "_chunk",
                       F.lag("_tail").over(Window.partitionBy(key).orderBy("_chunk"))
                       .alias("_carry"))
               .where(F.col("_carry").isNotNull()))
    joined = d.join(carried, [key, "_chunk"], "left")
    w = Window.partitionBy(key, "_chunk").orderBy(order)
    prev = F.coalesce(F.lag(row).over(w), F.col("_carry"))
    return joined.withColumn(alias, prev).drop("_carry", "_chunk")
