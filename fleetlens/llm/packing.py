"""Pack tokenized documents into fixed-length training sequences by best fit.

Documents are tokenized once and cut into pieces that fit a sequence. Pieces
and gaps are handled sorted by size. In each superstep the longest pieces
left all look for the next larger gap; where several want the same gaps, the
piece with the n-th rank takes the n-th gap; then the gaps shrink, and the
next superstep follows. Pieces that find no gap open new sequences.

There are at most as many sizes as tokens in a sequence, whatever the number
of documents. So the supersteps run on runs of equal gaps, from the count of
pieces per size, and give ranges of ranks for ranges of sequences. Ranking
the pieces and looking up their places is spread over the cluster.
"""

from __future__ import annotations

import base64
import bisect
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import read, stage

SEQUENCE_TOKENS = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k"
LEAST_PARTS = 256          # that the pieces of one size are ranked in
PART_PIECES = 1 << 16      # pieces of all sizes for each further part

# The vocabulary's split pattern and its special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
SPECIAL = {END_OF_TEXT: 50256}

# White space so long that the split pattern could run out of stack.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{100000,}")

PIECES = "piece int, start long, length long, ids_crc32 long"


def load_encoding(folder: str, name: str = VOCABULARY):
    """The byte-level vocabulary ``name`` of ``folder``, read from its table of ranks."""
    import tiktoken
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def token_ids(encoding, text: str) -> list[int]:
    """The text's token ids.

    Very long white space is encoded by itself. The pattern splits it in the
    same way: all of it is one piece, but for a last character that something
    other than a special token follows.
    """
    ids, at = [], 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text) and not text.startswith(END_OF_TEXT, run.end()))
        ids += encoding.encode(text[at:run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode(text[at:], allowed_special="all")


def cut(length: int, most: int) -> list[tuple[int, int]]:
    """(start, end) of the pieces of a document; only the first can be short."""
    first = length % most or min(length, most)
    return [(0, first), *((at, at + most) for at in range(first, length, most))]


def tokenized(documents: DataFrame, tokenizer_folder: str, most: int = SEQUENCE_TOKENS,
              end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """One row per piece of every document: doc_id, piece, start, length, ids_crc32 (and ids)."""
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(tokenizer_folder)
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column(1)):
                ids = np.array([*token_ids(encoding, text.as_py() or ""), end_id], "<u4")
                rows += [(at, k, a, b - a, zlib.crc32(ids[a:b].data), ids[a:b])
                         for k, (a, b) in enumerate(cut(len(ids), most))]
            place, *numbers, ids = zip(*rows) if rows else [()] * 6
            columns = [batch.column(0).take(pa.array(place, pa.int64())), pa.array(numbers[0], pa.int32()),
                       *(pa.array(x, pa.int64()) for x in numbers[1:])]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"doc_id {dict(documents.dtypes)['doc_id']}, {PIECES}" + ", ids array<int>" * with_ids
    names = [part.split()[0] for part in schema.split(", ")]
    return documents.select("doc_id", "text").mapInArrow(pieces, schema)


def best_fit(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts`` pieces of each length: (length, first rank, pieces, first sequence, offset).

    The piece of rank ``first rank + n`` goes to sequence ``first sequence + n``.
    ``gaps`` holds runs of sequences with equal gaps, (first sequence, number),
    by gap. The number of runs depends on the capacity alone.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    places, opened = [], 0

    def free(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                bisect.insort(sizes, gap)
            gaps.setdefault(gap, []).append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at == len(sizes):
                # The rest opens sequences, each to be filled before the next.
                number = -(-left // (capacity // length))
                free(capacity, opened, number)
                opened += number
                continue
            gap = sizes[at]
            first, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            taken = min(number, left)
            places.append((length, rank, taken, first, capacity - gap))
            free(gap, first + taken, number - taken)
            free(gap - length, first, taken)
            rank, left = rank + taken, left - taken
    return places


def packed(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with sequence_id and offset.

    Pieces of a size are ranked in parts, by hash, and the parts numbered one
    after the other, so a size that many documents share is no single task's
    work. The number of parts grows with the number of pieces.
    """
    salts = LEAST_PARTS + pieces.count() // PART_PIECES
    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts))
    salted = pieces.withColumn("salt", salt)
    parts = salted.groupBy("length", "salt").agg(F.count("*").alias("number"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    parts = stage(parts.withColumn("before", F.coalesce(F.sum("number").over(before), F.lit(0))), "piece-counts")
    counts = {r["length"]: r["n"] for r in parts.groupBy("length").agg(F.sum("number").alias("n")).collect()}
    places = np.array(sorted(best_fit(counts, capacity)), np.int64).reshape(-1, 5)

    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (salted.withColumn("within", F.row_number().over(within) - 1)
              .join(parts.drop("number"), ["length", "salt"])
              .withColumn("rank", F.col("before") + F.col("within")).select(*pieces.columns, "rank"))
    shared = pieces.sparkSession.sparkContext.broadcast(places)
    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            row = table[np.searchsorted(keys, (length << 48) + rank, side="right") - 1] if len(table) else table
            sequence = row[:, 3] + rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(row[:, 4])],
                names=names)

    fields = ", ".join(f"`{c}` {kind}" for c, kind in pieces.dtypes)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Null and empty texts are one token, the end mark. Repeated rows are packed
    as often as they occur. The vocabulary is read from ``tokenizer_folder``,
    by default the folder that TOKENIZER_DIR names.
    """
    return pack(read(spark, folder, "documents"), tokenizer_folder)


def pack(documents: DataFrame, tokenizer_folder: str | None = None,
         capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize ``documents`` and pack them into sequences of ``capacity`` tokens."""
    tokenizer_folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    return packed(stage(tokenized(documents, tokenizer_folder, capacity), "token-pieces"), capacity)
