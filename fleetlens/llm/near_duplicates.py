"""Near-duplicate documents by SimHash fingerprints.

Every word shingle is hashed to 64 bits; a fingerprint bit is set if it is
set in more than half of the hashes. Two fingerprints link if they differ in
few bits. To find the links without comparing all pairs, fingerprints are cut
into so few segments that one of them differs in one bit at most. Clearing
each set bit of a segment in turn gives its variants; of two segments that
differ in one bit, one has a variant equal to the other. An equality join on
the segment then finds all candidates, which are verified in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.graph import components
from fleetlens.llm.tables import free_name, read, stage

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2

# A segment value that more distinct fingerprints share is crowded: joining
# on it could pair all of them. Its fingerprints are linked by their whole width.
CROWDED = 64


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number; zero without words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    ones, total = np.zeros(BITS, np.int64), 0
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.fromiter((digest(join(s), SEED) for s in shingles), dtype=">u8")
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def with_fingerprints(df: DataFrame, name: str, text: str = "text",
                      shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with the fingerprint of ``text`` as the long column ``name``."""
    place = df.columns.index(text)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).cast(pa.binary())
            found = pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, name])

    return df.mapInArrow(add, T.StructType([*df.schema.fields, T.StructField(name, T.LongType())]))


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect the distinct ``fingerprint`` values within ``max_bits``.

    Not every pair is returned: a crowded neighbourhood gets links to one of
    its members, which connect the same fingerprints.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    segments = max_bits // 2 + 1
    width = BITS // segments
    mask = F.lit((1 << width) - 1 if segments > 1 else -1)
    cut = F.explode(F.array(*[
        F.struct(F.lit(s).alias("segment"),
                 F.shiftrightunsigned("fingerprint", s * width).bitwiseAND(mask).alias("value"))
        for s in range(segments)]))
    plain = fingerprints.select(F.col("fingerprint").alias("b"), cut.alias("s")).select("b", "s.*")
    set_bits = F.filter(F.array(*[F.lit(1 << k if k < 63 else -(1 << 63)) for k in range(width)]),
                        lambda bit: F.col("value").bitwiseAND(bit) != 0)
    variants = plain.withColumnRenamed("b", "a").select("a", "segment", F.explode(F.concat(
        F.array("value"), F.transform(set_bits, lambda bit: F.col("value").bitwiseXOR(bit)))).alias("value"))

    sizes = plain.groupBy("segment", "value").count()
    many = stage(sizes.where(F.col("count") > crowded).select("segment", "value"), "crowded-segments")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    few = (variants.join(plain.join(many, ["segment", "value"], "left_anti"), ["segment", "value"])
           .where((F.col("a") != F.col("b")) & near).select("a", "b"))
    if max_bits < 2:
        return few  # one segment: a value belongs to one fingerprint, so none is crowded
    # Fingerprints within two bits of each other both lie within one bit of some
    # value, and the at most 65 fingerprints around one value are all that near.
    inside = variants.join(many, ["segment", "value"], "left_semi").select("a").distinct()
    around = inside.select("a", F.explode(F.array(
        "a", *[F.col("a").bitwiseXOR(F.lit(1 << k if k < 63 else -(1 << 63))) for k in range(BITS)])).alias("value"))
    hubs = around.groupBy("value").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    return few.unionAll(around.join(hubs, "value").where("a <> b").select("a", "b"))


def linked_groups(df: DataFrame, name: str, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (fingerprint, root) for each distinct value of column ``name`` that has links."""
    distinct = stage(df.select(F.col(name).alias("fingerprint")).distinct(), "fingerprints")
    return components(links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest doc_id that its links reach.

    A document without words, null text included, has fingerprint zero and
    links like any other. Repeated rows fall into one group.
    """
    documents = read(spark, folder, "documents").select("doc_id", "text")
    prints = stage(with_fingerprints(documents, "fingerprint").drop("text"), "document-fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = (first.join(linked_groups(prints, "fingerprint"), "fingerprint", "left")
             .withColumn("root", F.coalesce("root", "fingerprint")))
    roots = stage(roots, "fingerprint-groups")
    smallest = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = roots.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """One document of every group of near duplicates: that with the smallest doc_id.

    Of rows with the same doc_id and fingerprint one stays; a null doc_id
    comes last. Documents without words form one group.
    """
    name = free_name(documents, "fingerprint")
    prints = stage(with_fingerprints(documents, name, shingle_words=shingle_words), "fingerprinted-documents")
    roots = linked_groups(prints, name, max_bits).withColumnRenamed("fingerprint", name)
    order = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.col(name).alias("print"))
    first = prints.select("doc_id", name).groupBy(name).agg(F.min(order).alias("first"))
    chosen = (first.join(roots, name, "left").groupBy(F.coalesce("root", name))
              .agg(F.min("first").alias("first")).select("first.*"))
    same = prints["doc_id"].eqNullSafe(chosen["id"]) & (prints[name] == chosen["print"])
    return prints.join(chosen, same, "left_semi").dropDuplicates([name]).select(*documents.columns)
