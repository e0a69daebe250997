"""Approximate nearest neighbours by inner product, scanning few dimensions of most vectors.

Vectors are grouped into lists around centres, and a query visits the lists
with the nearest centres. Within a list, vectors are rotated at random and
compared block of columns by block of columns: after a rotation, a partial
distance estimates the whole one, and its error is bounded with high
probability. A candidate is abandoned as soon as a test rejects that it could
still be among the nearest. Survivors get their exact product.

An added coordinate gives all vectors the same length, so that the largest
inner product is the smallest distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import read, stage

NEAREST = 20
QUERY_STEP = 20            # every vec_id divisible by this is a query
FIT_SAMPLE = 20_000        # vectors that the centres are fitted to, at most
MOST_LISTS = 4_096
RECALL = 0.97              # that the number of visited lists is chosen for, on the sample
BLOCK_ROWS = 8_192         # of a list that are scanned in one group
BLOCK_QUERIES = 4_096      # that scan them there
COLUMNS = 16               # compared between two tests
CONFIDENCE = 2.6           # of a test; higher abandons later
SEED = 11


def usable(vector: Column) -> Column:
    """Whether a vector takes part: no null or non-finite component, not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def augmented(vectors: np.ndarray, longest2: float) -> np.ndarray:
    """Vectors with the coordinate that makes their squared length ``longest2``."""
    return np.column_stack([vectors, np.sqrt(np.maximum(longest2 - (vectors ** 2).sum(1), 0.0))])


def fit_centres(sample: np.ndarray, lists: int, steps: int = 10) -> np.ndarray:
    """Centres of ``lists`` groups of the sample."""
    random = np.random.default_rng(SEED)
    centres = sample[random.choice(len(sample), lists, replace=False)]
    for _ in range(steps):
        near = nearest_centres(sample, centres, 1)[:, 0]
        order = np.argsort(near, kind="stable")
        found, starts = np.unique(near[order], return_index=True)
        centres = centres.copy()
        centres[found] = np.add.reduceat(sample[order], starts) / np.diff([*starts, len(sample)])[:, None]
    return centres


def nearest_centres(vectors: np.ndarray, centres: np.ndarray, number: int) -> np.ndarray:
    """The nearest centres of each vector, nearest first."""
    out = []
    for part in np.array_split(vectors, -(-len(vectors) // 2048) or 1):
        far = (centres ** 2).sum(1) - 2.0 * part @ centres.T
        near = np.argpartition(far, number - 1, axis=1)[:, :number] if number < len(centres) else \
            np.broadcast_to(np.arange(number), far.shape)
        out.append(np.take_along_axis(near, np.argsort(np.take_along_axis(far, near, 1), axis=1, kind="stable"), 1))
    return np.concatenate(out)


def visits_for(sample: np.ndarray, centres: np.ndarray, recall: float, nearest: int) -> int:
    """Lists to visit so that the sample's own nearest are found with the wanted recall."""
    queries = sample[:: max(1, len(sample) // 300)]
    scores = queries[:, :-1] @ sample[:, :-1].T
    best = np.argpartition(-scores, min(nearest, len(sample) - 1), axis=1)[:, :nearest]
    places = np.argsort(nearest_centres(np.column_stack([queries[:, :-1], np.zeros(len(queries))]), centres, len(centres)), axis=1)
    lists = nearest_centres(sample, centres, 1)[:, 0]
    found = np.sort(np.take_along_axis(places, lists[best], 1), axis=None)
    return int(found[min(len(found) - 1, math.ceil(recall * len(found)))]) + 1


def scan(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, rotation: np.ndarray,
         longest2: float, nearest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each query's nearest vectors here, nearest first: their ids and exact products."""
    width = rotation.shape[0]
    turned = np.ascontiguousarray((augmented(vectors, longest2) @ rotation).T)
    asked = np.column_stack([queries, np.zeros(len(queries))]) @ rotation
    for query, at in zip(queries, asked):
        alive = np.arange(len(ids))
        if len(alive) > 4 * nearest:
            # The exact distances of a few likely candidates give the first limit.
            distance = ((turned[:COLUMNS] - at[:COLUMNS, None]) ** 2).sum(0)[alive]
            first = alive[np.argpartition(distance, 2 * nearest)[:2 * nearest]]
            limit = np.partition(((turned[:, first] - at[:, None]) ** 2).sum(0), nearest - 1)[nearest - 1]
            for seen in range(COLUMNS, width, COLUMNS):
                bound = limit * (1.0 + CONFIDENCE / math.sqrt(seen)) ** 2 * seen / width
                stay = distance <= bound
                alive, distance = alive[stay], distance[stay]
                more = slice(seen, min(seen + COLUMNS, width))
                distance = distance + ((turned[more][:, alive] - at[more, None]) ** 2).sum(0)
            alive = alive[distance <= limit * (1.0 + 1e-9) + 1e-12]
        scores = (vectors[alive] * query).sum(axis=1)
        order = np.lexsort((ids[alive], -scores))[:nearest]
        yield ids[alive][order], scores[order]


def matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def search(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` (vec_id, embedding) for every row of ``queries``
    (query_id, embedding), as an array ``found`` of (rank, vec_id, score).

    Both hold usable vectors of one width, and each query vector occurs once.
    The centres and the number of lists to visit are fitted to a bounded
    sample; all vectors are then indexed. Long lists, and lists that many
    queries visit, are split into blocks.
    """
    spark = vectors.sparkSession
    length2 = F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    total, longest2, width = vectors.agg(F.count("*"), F.max(length2), F.max(F.size("embedding"))).first()
    schema = "query_id long, found array<struct<rank: int, vec_id: long, score: double>>"
    if not total:
        return spark.createDataFrame([], schema)
    size = min(FIT_SAMPLE, max(1_000, 8_000_000 // width))
    taken = vectors.orderBy(F.xxhash64("vec_id", F.lit(SEED)), "vec_id").limit(size)
    sample = augmented(np.array([r[0] for r in taken.select("embedding").collect()], np.float64), longest2)
    centres = fit_centres(sample, min(len(sample), MOST_LISTS, max(1, math.isqrt(total))))
    visits = visits_for(sample, centres, RECALL, nearest)
    rotation = np.linalg.qr(np.random.default_rng(SEED).normal(size=(width + 1, width + 1)))[0]

    def assign(number: int, extra: float):
        def lists(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                at = matrix(frame["embedding"]) if len(frame) else np.zeros((0, width))
                near = nearest_centres(augmented(at, extra), centres, number) if len(frame) else at[:, :0]
                yield frame.assign(lists=list(near.astype(np.int32)))
        return lists

    kinds = "embedding array<float>, lists array<int>"
    listed = stage(vectors.mapInPandas(assign(1, longest2), f"vec_id long, {kinds}")
                   .select("vec_id", "embedding", F.col("lists")[0].alias("list")), "listed-vectors")
    asked = stage(queries.mapInPandas(assign(visits, 0.0), f"query_id long, {kinds}")
                  .select("query_id", "embedding", F.explode("lists").alias("list")), "listed-queries")
    # Blocks of each list: one row per list, at most MOST_LISTS.
    blocks = (listed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
              .join(asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("parts")), "list"))
    blocks = stage(blocks, "list-blocks")
    every = lambda c: F.explode(F.sequence(F.lit(0), F.col(c) - 1))
    spread = lambda key, c: F.pmod(F.xxhash64(key), F.col(c)).cast("int")
    rows = (listed.join(F.broadcast(blocks), "list").withColumn("block", spread("vec_id", "blocks"))
            .withColumn("part", every("parts")).drop("blocks", "parts"))
    seekers = (asked.join(F.broadcast(blocks), "list").withColumn("part", spread("query_id", "parts"))
               .withColumn("block", every("blocks")).drop("blocks", "parts"))

    def find(here: pd.DataFrame, seeking: pd.DataFrame) -> pd.DataFrame:
        if here.empty or seeking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = list(scan(matrix(seeking["embedding"]), matrix(here["embedding"]), here["vec_id"].to_numpy(),
                          rotation, longest2, nearest))
        return pd.DataFrame({
            "query_id": np.repeat(seeking["query_id"].to_numpy(), [len(ids) for ids, _ in found]),
            "vec_id": np.concatenate([ids for ids, _ in found]),
            "score": np.concatenate([scores for _, scores in found])})

    keys = ["list", "block", "part"]
    near = rows.groupBy(*keys).cogroup(seekers.groupBy(*keys)).applyInPandas(
        find, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest)
    return best.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest 20 vectors of every query vector by inner product.

    Queries are the rows whose vec_id is divisible by 20; a query's own row
    is no candidate. Rows without an id, unusable vectors and vectors of
    another width than most take no part. Repeated rows count once. Equal
    scores are ordered by vec_id, so of equal vectors only those with the
    smallest ids can be found, and the others needn't be searched.
    """
    rows = read(spark, folder, "embeddings").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
    rows = rows.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).distinct()
    rows = stage(rows, "usable-vectors")
    width = rows.groupBy(F.size("embedding").alias("w")).count().orderBy(F.desc("count"), "w").first()
    rows = rows.where(F.size("embedding") == (width[0] if width else 0))
    equal = Window.partitionBy("embedding").orderBy("vec_id")
    smallest = rows.withColumn("place", F.row_number().over(equal)).where(F.col("place") <= NEAREST + 1).drop("place")
    queries = rows.where(F.col("vec_id") % QUERY_STEP == 0)
    distinct = stage(queries.groupBy("embedding").agg(F.min("vec_id").alias("query_id")), "query-vectors")
    found = search(stage(smallest, "candidate-vectors"), distinct.select("query_id", "embedding"), NEAREST + 1)
    of = distinct.withColumnRenamed("query_id", "key")
    each = queries.join(of, "embedding").select(F.col("vec_id").alias("own"), F.col("key").alias("query_id"))
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("own")), 1, NEAREST)
    return each.join(found, "query_id").select(F.col("own").alias("query_id"), F.posexplode(others)).select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", "col.score")
