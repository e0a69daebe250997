"""Mix sources to target weights by pivotal rounding of copy numbers.

Every document of a source should be taken the same fractional number of
times. Pivotal rounding makes these numbers whole without moving the source's
total: a document with an open fraction trades words with others, by a fair
draw, until one side is settled. What is left of each block of documents
meets the leftovers of other blocks, level by level, until one document per
source is open; that one is drawn alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import free_name, read, stage, word_count

WEIGHTS = (1, 2, 3)        # of the sources in order, repeating
MAX_COPIES = 3
BLOCK = 4_096              # documents that trade in one group
FAN_IN = 4_096             # blocks whose leftovers meet in one group
SEED = 17


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
            max_copies: int = MAX_COPIES) -> DataFrame:
    """Target words of every source, from ``sizes`` (source, source_size, documents).

    The weights share the total; no target exceeds ``max_copies`` times its
    source's size, and the excess goes to the others by weight. Sources are
    taken in order of the ratio of limit to weight: those that reach their
    limit come first, and the rest share what remains.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights)))
    table = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place))
    table = table.withColumn("limit", F.col("source_size") * float(max_copies))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("level", left / weight_left)
    # The first source below its limit sets the level for all that follow.
    # (Levels worked out after it are lower, as they count it as full.)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    return table.select("source", "source_size", "documents", target.alias("target"))


def settle_block(size: np.ndarray, part: float, draws: np.ndarray) -> np.ndarray:
    """Fractions of documents that all start at ``part``, after trading longest first.

    Each document trades with all that follow it: words move between it and
    the rest, spread evenly, until it is settled or the rest is. The draw is
    fair, so expected fractions stay, and the sum of words stays exactly. Only
    where the rest can settle it in one direction alone, as for a document
    longer than all words still to give, that direction is taken. A long
    document is thus settled while short ones are left to make up for it. At
    most one document stays open, normally the shortest.
    """
    out = np.zeros(len(size))
    rest = float(size.sum())
    for i, (a, draw) in enumerate(zip(size.tolist(), draws.tolist())):
        rest -= a
        up, down = min((1.0 - part) * a, part * rest), min(part * a, (1.0 - part) * rest)
        if up + down < 1e-9:
            # Nothing follows, or what follows is settled: this one alone is open.
            out[i] = part
            continue
        whole_up, whole_down = up == (1.0 - part) * a, down == part * a
        if whole_up if whole_up != whole_down else draw * (up + down) < down:
            out[i], part = part + up / a, part - up / rest
        else:
            out[i], part = part - down / a, part + down / rest
        part = min(max(part, 0.0), 1.0)
    return np.where(np.abs(out - np.round(out)) < 1e-9, np.round(out), out)


def settle_pairs(size: np.ndarray, parts: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Open fractions after trading in pairs, in order; one at most stays open.

    Words move between two documents until one is settled; the other goes on
    to the next pair.
    """
    out, held = parts.astype(float).tolist(), -1
    size = size.tolist()
    for i, draw in enumerate(draws.tolist()):
        if held < 0:
            held = i
            continue
        q, p, a, b = out[held], out[i], size[held], size[i]
        up, down = min((1.0 - q) * a, p * b), min(q * a, (1.0 - p) * b)
        moved = up if draw * (up + down) < down else -down
        out[held], out[i] = (round(x) if abs(x - round(x)) < 1e-9 else x for x in (q + moved / a, p - moved / b))
        if 0.0 < out[i] < 1.0:
            held = i
        elif not 0.0 < out[held] < 1.0:
            held = -1
    return np.array(out, float)


def settled(df: DataFrame, keys: list[str], first: bool) -> DataFrame:
    """``df`` (size, part, draw, row_key, ...) with trades made within each group of ``keys``."""
    def trade(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "draw", "row_key"], ascending=[False, True, True], kind="stable")
        size, part, draw = (rows[c].to_numpy() for c in ("size", "part", "draw"))
        return rows.assign(part=settle_block(size, part[0], draw) if first else settle_pairs(size, part, draw))

    return df.groupBy(*keys).applyInPandas(trade, df.schema)


def copies(df: DataFrame, seed: int = SEED, weights: tuple[int, ...] = WEIGHTS,
           max_copies: int = MAX_COPIES, block: int = BLOCK, fan_in: int = FAN_IN) -> DataFrame:
    """``df`` (row_key long, source, size) with source_size, target and whole ``copies``.

    ``row_key`` seeds a document's draws and is never null, nor are further
    columns. Which of several equal rows is taken more often is open. Documents without words are taken once if
    their source is taken in full or more, else not at all.
    """
    sizes = df.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    goals = stage(targets(sizes, weights, max_copies), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    goals = goals.withColumn("rate", rate).withColumnRenamed("source", "of")
    rows = df.join(goals, df["source"].eqNullSafe(goals["of"]), "left").drop("of")
    draw = lambda *more: (F.shiftrightunsigned(F.xxhash64("row_key", F.lit(seed), *more), 11) / float(1 << 53))
    whole = F.floor("rate")
    rows = rows.select(
        *df.columns, "source_size", "target", whole.alias("whole"),
        F.when(F.col("size") > 0, F.col("rate") - whole).otherwise(0.0).alias("part"), draw().alias("draw"),
        F.pmod(F.xxhash64("row_key", F.lit(seed + 1)), F.ceil(F.col("documents") / block)).alias("block"))
    blocks = goals.agg(F.max(F.ceil(F.col("documents") / block))).first()[0] or 1
    is_open = "part > 0 and part < 1"
    done = [rows.where(f"not ({is_open})")]
    rows, first = rows.where(is_open), True
    while True:
        rows, first = stage(settled(rows, ["source", "block"], first), "mix-level"), False
        done.append(rows.where(f"not ({is_open})"))
        rows = rows.where(is_open)
        if blocks <= 1:
            break
        blocks = -(-blocks // fan_in)
        rows = rows.withColumn("block", F.floor(F.col("block") / fan_in).cast("long"))
    done.append(rows.withColumn("part", (draw(F.lit("last")) < F.col("part")).cast("double")))
    out = done[0]
    for more in done[1:]:
        out = out.unionAll(more)
    return out.select(*df.columns, "source_size", "target", (F.col("whole") + F.col("part")).cast("long").alias("copies"))


def mixed_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, repeats counted.

    Null texts have no words. Documents without a source form a source of
    their own, last in order. Running it again gives the same rows.
    """
    rows = read(spark, folder, "documents").select(
        "source", word_count(F.col("text")).alias("size"), F.col("doc_id").isNotNull().alias("has_id"),
        F.coalesce("doc_id", F.lit(-1)).cast("long").alias("row_key"))
    return copies(stage(rows, "document-sizes")).select(
        F.when(F.col("has_id"), F.col("row_key")).alias("doc_id"), "size", "source_size", "target",
        (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def mix(documents: DataFrame, **settings) -> DataFrame:
    """The documents that the mix takes, each row as often as it is taken.

    Equal rows stand for each other: one of them is repeated for all.
    """
    name, times = free_name(documents, "row_key"), free_name(documents, "times")
    hashed = [F.col(c) for c, kind in documents.dtypes if "map<" not in kind]
    keyed = documents.withColumn(name, F.xxhash64(*hashed))
    narrow = stage(keyed.select("source", word_count(F.col("text")).alias("size"),
                                F.col(name).alias("row_key")), "document-sizes")
    taken = (copies(narrow, **settings).groupBy(F.col("row_key").alias(name))
             .agg(F.sum("copies").cast("int").alias(times)).where(F.col(times) > 0))
    return (keyed.join(taken, name).dropDuplicates([name])
            .withColumn(times, F.explode(F.sequence(F.lit(1), times))).select(*documents.columns))
