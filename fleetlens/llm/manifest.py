"""A manifest that proves which documents a dataset holds: hash trees over its documents.

Each source has a tree over its documents in order of doc_id, and one more tree
joins the sources. Every 16 neighbours of a level have a common parent, so the
digits of a document's rank, in base 16, are its path. Grouping by all digits
but the last, then all but the last two, and so on, nests the nodes of a block
into one row of bounded size. The tops of the blocks are the leaves of the next
blocks above. Proofs are read off the nested rows on the way down again, block
by block, so no node is ever joined with its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import read, stage

BITS = 4                   # of a digit: 16 nodes have a common parent
DIGITS = 3                 # levels in a block, which thus holds at most 4,096 nodes
HEX = 64                   # characters of a hash
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

PATH = "array<struct<before:string,after:string>>"


def joined_hash(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_hash(*values: Column) -> Column:
    """Hash of a row's values. Each is preceded by its length in bytes, so no two rows read the same."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")),
                        F.lit("-")) for v in values]
    return joined_hash(F.concat(*parts))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the hashes beside its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: joined_hash(F.concat(level["before"], node, level["after"])))


def siblings(path: Column) -> Column:
    """All hashes beside a path, from the leaf upwards, as one text."""
    return F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), "")


def ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (tree, ...) with ``rank`` from 0 in their tree, by ``order``, and ``size``, the tree's rows.

    Rows are sorted across the cluster by ranges, so a tree of any size is
    spread over tasks. Only the number of its rows in each range is added up.
    """
    placed = stage(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    span = F.shiftright("at", 33)
    spans = placed.groupBy(F.col("tree").alias("_tree"), span.alias("_span")).agg(
        F.count("*").alias("_rows"), F.min("at").alias("_first"))
    tree = Window.partitionBy("_tree")
    before = F.sum("_rows").over(tree.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.select("_tree", "_span", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_rows").over(tree).alias("size"))
    return (placed.join(spans, F.col("tree").eqNullSafe(F.col("_tree")) & (span == F.col("_span")))
            .withColumn("rank", F.col("at") + F.col("_shift")).drop("at", "_tree", "_span", "_shift"))


def blocks_of(nodes: DataFrame, level: int) -> DataFrame:
    """Nodes of a level (tree, size, rank, hash, item) nested into one row per block, with its top ``hash``.

    A tree ends where one node is left: a level above that passes the node on.
    """
    digit = lambda k: F.shiftright("rank", BITS * k).bitwiseAND((1 << BITS) - 1).cast("int").alias(f"d{k}")
    rows = nodes.select("tree", "size", F.shiftright("rank", BITS * DIGITS).alias("block"),
                        *[digit(k) for k in range(1, DIGITS)], F.struct(digit(0), "hash", "item").alias("node"))
    rows = rows.repartition("tree", "block")
    for k in range(1, DIGITS + 1):
        higher = [f"d{j}" for j in range(k, DIGITS)]
        rows = rows.groupBy("tree", "size", "block", *higher).agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        hashes = F.array_join("nodes.hash", "")
        grouped = F.col("size") > F.lit(1 << BITS * (level + k - 1))
        rows = rows.withColumn("hashes", F.when(grouped, hashes)).withColumn(
            "hash", F.when(grouped, joined_hash(hashes)).otherwise(hashes))
        if higher:
            rows = rows.select("tree", "size", "block", *higher[1:], F.struct(higher[0], "hash", "hashes", "nodes").alias("node"))
    return rows


def rolled_up(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of every level, from the leaves to the level where each tree is one block."""
    most = leaves.agg(F.max("size")).first()[0] or 0
    levels, nodes = [], leaves
    while True:
        level = DIGITS * len(levels)
        levels.append(stage(blocks_of(nodes, level), "manifest-blocks"))
        if most <= 1 << BITS * (level + DIGITS):
            return levels
        nodes = levels[-1].select("tree", "size", F.col("block").alias("rank"), "hash", F.lit(0).alias("item"))


def handed_down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf (hash, item) with its path to the top and what its tree was given.

    ``above`` has one row (tree, rank 0, path, given) for each tree. A block
    and its own path are two rows with the same key, brought together by
    grouping.
    """
    def beside(parent: Column, at: Column) -> Column:
        """The hashes on both sides of a child; null where the level only passes its node on."""
        hashes = parent["hashes"]
        before = F.substring(hashes, F.lit(1), at * HEX)
        return F.when(hashes.isNotNull(), F.struct(
            before.alias("before"), F.substring(hashes, at * HEX + HEX + 1, F.length(hashes)).alias("after")))

    def leaves_of(parent: Column, path: list) -> Column:
        """The leaves below a node; ``path`` leads from the node to the top of the block."""
        if len(path) == DIGITS - 1:
            return F.transform(parent["nodes"], lambda leaf, at: F.struct(
                leaf["d0"].alias("digit"), leaf["hash"].alias("hash"), leaf["item"].alias("item"),
                F.array(beside(parent, at), *path).alias("path")))
        return F.flatten(F.transform(parent["nodes"], lambda node, at: leaves_of(node, [beside(parent, at), *path])))

    for blocks in reversed(levels):
        given = above.select("tree", F.col("rank").alias("block"), F.struct("path", "given").alias("above"))
        both = blocks.select("tree", "block", F.struct("hashes", "nodes").alias("top")).unionByName(
            given, allowMissingColumns=True)
        whole = both.groupBy("tree", "block").agg(F.first("top", True).alias("top"), F.first("above", True).alias("above"))
        leaves = whole.select("tree", "block", "above", F.posexplode(leaves_of(F.col("top"), [])).alias("place", "leaf"))
        path = F.concat(F.filter("leaf.path", lambda level: level.isNotNull()), "above.path")
        above = leaves.select("tree", (F.col("block") * (1 << BITS * DIGITS) + F.col("place")).alias("rank"),
                              "leaf.hash", "leaf.item", path.alias("path"), "above.given")
    return above


def manifest(documents: DataFrame, changed: Column | None = None) -> DataFrame:
    """One row per document: doc_id, source, leaf, subroot, root, and the path that proves it.

    ``path`` lists, from the leaf upwards, the hashes before and after the
    document's own at each level; ``folded`` leads from a leaf back to the root.
    With ``changed``, a text to check instead of the document's own, the column
    ``changed_leaf`` is that text's leaf, null where ``changed`` is null.

    Null values, the source included, have a hash of their own. Documents with
    the same source and doc_id are put in order of their leaves; repeated rows
    each have a place. Only the columns of ``LEAF_COLUMNS`` count. Texts may be
    of any length. An empty table has no rows and no root.
    """
    columns = [F.col(c) for c in LEAF_COLUMNS]
    other = F.lit(None).cast("string") if changed is None else F.when(
        changed.isNotNull(), leaf_hash(*columns[:-1], changed))
    leaves = documents.select(F.col("source").alias("tree"), "doc_id", leaf_hash(*columns).alias("hash"),
                              other.alias("changed_leaf"))
    leaves = ranked(stage(leaves, "leaves"), ["doc_id", "hash", "changed_leaf"])
    sources = rolled_up(leaves.select("tree", "size", "rank", "hash", F.struct("doc_id", "changed_leaf").alias("item")))

    tops = sources[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash")
    dataset = rolled_up(ranked(tops, ["source"]).withColumn("item", F.struct("source")))
    start = dataset[-1].select("tree", F.lit(0).cast("long").alias("rank"), F.array().cast(PATH).alias("path"),
                               F.col("hash").alias("given"))
    roots = stage(handed_down(dataset, start), "source-roots")
    start = roots.select(F.col("item.source").alias("tree"), F.lit(0).cast("long").alias("rank"), "path",
                         F.struct(F.col("hash").alias("subroot"), F.col("given").alias("root")).alias("given"))
    return handed_down(sources, start).select(
        "item.doc_id", F.col("tree").alias("source"), F.col("hash").alias("leaf"), "item.changed_leaf", "given.subroot",
        "given.root", "path")


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of ``documents``, tested on a fifth of them with their capitals made small.

    ``verified`` is false exactly where that changes the text.
    """
    documents = read(spark, folder, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    tampered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0,
                      F.translate("text", capitals, capitals.lower()))
    rows = manifest(documents, tampered)
    root = folded(F.coalesce("changed_leaf", "leaf"), F.col("path"))
    return rows.select("doc_id", "leaf", "subroot", "root", joined_hash(siblings(F.col("path"))).alias("proof_sha256"),
                       root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
