"""Drop lines that repeat across documents, such as menus and notices.

Every distinct line is counted once, by its hash. The lines are cut into
shards of bounded size. Each shard is a minimal perfect hash: a few bit arrays
that give every line of the shard its own place in compact arrays, which hold a
fingerprint, the number of documents, and the last document with the line.
Documents send the hashes of their lines to the shards and look them up there.
No text leaves its document, and no line meets the other copies of itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import free_name, read, stage

SHORTEST = 20              # code points of a line that can be dropped
DOCUMENTS = 3              # that must hold a line before it is dropped
SHARD_LINES = 1 << 16      # distinct lines in a shard, about
PART_PROBES = 1 << 22      # lookups handled in one go
MOST_SPLIT = 4096          # shards that can be so busy that their lookups are split

SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
NO_ID = -(1 << 63)         # stands for a missing doc_id

INDEX = "bits binary, sizes array<long>, fingerprints binary, counts binary, last binary"


def hashed_lines(text: bytes, shortest: int = SHORTEST) -> Iterator[tuple[int, int] | None]:
    """A 64-bit hash and a 32-bit fingerprint for each line; None for one too short to drop.

    White space around a line and the case of A to Z make no difference.
    """
    for line in text.split(b"\n"):
        line = line.strip(SPACE).lower()
        if len(line) < shortest or len(line) < 4 * shortest and len(line.decode("utf-8", "replace")) < shortest:
            yield None
        else:
            value = xxhash.xxh3_128_intdigest(line)
            yield (value & (1 << 64) - 1) - (1 << 63), value >> 96


def places(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    """Pseudo-random places below ``size`` for hashes and fingerprints, new ones at every level."""
    mixed = high.view(np.uint64) ^ (low.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(factor)
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def perfect_hash(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Bit arrays, joined, and their sizes for distinct pairs of hash and fingerprint.

    A line that has a place for itself at a level sets the bit there; the
    others go on to the next level. The number of bits set before a line's own
    is its place in the arrays, so no place stays empty.
    """
    levels, sizes = [np.zeros(0, bool)], []
    while len(high):
        sizes.append(2 * len(high) + 6)
        at = places(high, low, len(sizes) - 1, sizes[-1])
        alone = np.bincount(at, minlength=sizes[-1]) == 1
        levels.append(alone)
        high, low = high[~alone[at]], low[~alone[at]]
    return np.concatenate(levels), sizes


def looked_up(bits: np.ndarray, sizes: list[int], high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Place of each line in the arrays; -1 for some of those that aren't in the shard."""
    rank, found = np.cumsum(bits) - 1, np.full(len(high), -1)
    left, before = np.arange(len(high)), 0
    for level, size in enumerate(sizes):
        at = places(high[left], low[left], level, size) + before
        found[left[bits[at]]] = rank[at[bits[at]]]
        left, before = left[~bits[at]], before + size
    return found


def indexed(lines: pa.Table) -> pa.Table:
    """One shard's index from its lines (shard, high, low, documents, last)."""
    high, low, documents, last = (lines[c].to_numpy() for c in ("high", "low", "documents", "last"))
    bits, sizes = perfect_hash(high, low)
    order = np.argsort(looked_up(bits, sizes, high, low))
    return pa.table({
        "shard": lines["shard"][:1], "bits": [np.packbits(bits).tobytes()], "sizes": pa.array([sizes], pa.list_(pa.int64())),
        "fingerprints": [low[order].astype("<u4").tobytes()],
        "counts": [np.minimum(documents[order], 255).astype(np.uint8).tobytes()], "last": [last[order].astype("<i8").tobytes()]})


def probed(documents_needed: int):
    """Look lines up in the shard that comes before them; keep those to be dropped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = sizes = arrays = None
        for batch in batches:
            starts = [i for i, s in enumerate(batch["sizes"].is_valid().to_pylist()) if s]
            for start, end in zip([-1, *starts], [*starts, batch.num_rows]):
                if start >= 0:
                    row = batch.slice(start, 1).to_pylist()[0]
                    sizes = row["sizes"]
                    bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(sizes)).astype(bool)
                    arrays = [np.frombuffer(row[c], kind) for c, kind in
                              (("fingerprints", "<u4"), ("counts", np.uint8), ("last", "<i8"))]
                lines = batch.slice(start + 1, end - start - 1)
                if not lines.num_rows:
                    continue
                document, high, low = (lines[c].to_numpy(zero_copy_only=False) for c in ("document", "high", "low"))
                at = looked_up(bits, sizes, high, low)
                fingerprints, counts, last = (a[at] for a in arrays)
                drop = (at >= 0) & (fingerprints == low) & (counts >= documents_needed) & (last != document)
                yield pa.RecordBatch.from_arrays([pa.array(x[drop]) for x in (document, high)], ["document", "high"])
    return run


def repeated_lines(documents: DataFrame, shortest: int = SHORTEST, documents_needed: int = DOCUMENTS) -> DataFrame:
    """(document, high): hashes of the lines that each document loses.

    ``documents_needed`` is at most 255. ``documents`` has the columns document
    (a number) and text (binary).
    """
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(at, *line) for at, text in enumerate(batch.column(1))
                     for line in {*hashed_lines(text.as_py() or b"", shortest)} - {None}]
            at, high, low = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(high, pa.int64()), pa.array(low, pa.int64())],
                ["document", "high", "low"])

    lines = stage(documents.mapInArrow(hashes, "document long, high long, low long"), "line-hashes")
    counted = stage(lines.groupBy("high", "low").agg(F.count("*").alias("documents"), F.max("document").alias("last")),
                    "line-counts")
    shards = counted.count() // SHARD_LINES + 1
    shard = F.pmod("high", F.lit(shards)).alias("shard")
    index = stage(counted.select(shard, "*").groupBy("shard").applyInArrow(indexed, f"shard long, {INDEX}"), "line-index")

    # The lookups of a very common line go to several copies of its shard.
    loads = counted.groupBy(shard).agg(F.sum("documents").alias("probes"))
    most = max(PART_PROBES, (lines.count() // MOST_SPLIT) + 1)
    busy = F.broadcast(stage(loads.where(F.col("probes") > most).select(
        "shard", F.ceil(F.col("probes") / most).alias("parts")), "busy-shards"))
    parts = F.coalesce("parts", F.lit(1))
    copies = (index.join(busy, "shard", "left")
              .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts"))
    probes = (lines.select("*", shard).join(busy, "shard", "left")
              .withColumn("part", F.pmod(F.xxhash64("document"), parts)).drop("parts"))
    together = (copies.unionByName(probes, allowMissingColumns=True).repartition("shard", "part")
                .sortWithinPartitions("shard", "part", F.col("sizes").isNull()))
    return together.mapInArrow(probed(documents_needed), "document long, high long")


def without_repeated_lines(documents: DataFrame, shortest: int = SHORTEST,
                           documents_needed: int = DOCUMENTS) -> DataFrame:
    """``documents`` (doc_id, text and any others) without lines that many documents share.

    A line of at least ``shortest`` code points that at least
    ``documents_needed`` documents hold stays only in the one with the largest
    doc_id. ``n_lines`` counts a text's lines before, ``n_dropped`` those gone;
    the columns get longer names where these are taken. A null or empty text is
    one empty line and stays as it is. Rows with the same doc_id count as
    documents each; the largest keeps the line in all its rows. A null doc_id is
    smaller than any other. Lines keep their order and case; texts may be of
    any length.
    """
    document, repeated = free_name(documents, "document"), free_name(documents, "repeated")
    n_lines, n_dropped = free_name(documents, "n_lines"), free_name(documents, "n_dropped")
    numbered = documents.withColumn(document, F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    found = repeated_lines(numbered.select(F.col(document).alias("document"), F.col("text").cast("binary")),
                           shortest, documents_needed)
    per_document = found.groupBy(F.col("document").alias(document)).agg(F.collect_set("high").alias(repeated))
    joined = numbered.join(per_document, document, "left").select(*documents.columns, repeated)
    text = documents.columns.index("text")
    names = [*documents.columns, n_lines, n_dropped]

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, before, dropped = [], [], []
            for value, gone in zip(batch.column(text), batch.column(len(names) - 2)):
                value, gone = value.as_py(), gone.as_py()
                lines = (value or "").split("\n")
                stay = lines
                if gone:
                    gone = set(gone)
                    stay = [line for line, key in zip(lines, hashed_lines(value.encode(), shortest))
                            if key is None or key[0] not in gone]
                    value = "\n".join(stay)
                texts.append(value)
                before.append(len(lines))
                dropped.append(len(lines) - len(stay))
            columns = batch.columns[:-1]
            columns[text] = pa.array(texts, batch.column(text).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], names)

    fields = ", ".join(f"`{c}` {kind}" for c, kind in documents.dtypes)
    return joined.mapInArrow(kept, f"{fields}, `{n_lines}` long, `{n_dropped}` long")


def line_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document: its lines, how many of them repeat elsewhere, and a checksum of what stays."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
