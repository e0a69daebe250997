"""Score texts for toxicity from the character n-grams of their words.

Every n-gram inside a word, with the spaces around it, has a small vector.
The vectors of a passage are averaged and go through a linear softmax. Both
are trained together, so misspelt words never seen in training share most of
their vectors with the right spelling. A text counts as toxic as its most
toxic passage; a few words thus aren't lost in a long text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import read

LENGTHS = (3, 4, 5)        # of n-grams, in bytes
BUCKETS = 1 << 18
WIDTH = 8                  # of an n-gram's vector
PASSAGE = 32               # bytes, a few words
PRIOR = 10.0               # neutral n-grams added to each average; steadies short passages
SLICE = PASSAGE << 15      # bytes of a text that are handled at once

SAMPLE = 1_000             # training texts for each label, at most
SAMPLE_BYTES = 20_000      # of a training text; a longer one gives passages from all over it
STRETCH = 1_000            # bytes of a long text that are taken in one piece
STEPS = 60
START = 0.1                # spread of the vectors before training
RATE = 1.0
TURN = 0.05                # step of the softmax's weights
SEED = 5

# ASCII letters in lower case and all bytes of other letters; anything else is a space.
LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def n_grams(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of a text's n-grams and the passages they start in, slice by slice."""
    padded = b" " + text.translate(LETTERS) + b" " * max(LENGTHS)
    for at in range(0, len(text) + 1, SLICE):
        letters = np.frombuffer(padded[at:at + SLICE + max(LENGTHS)], np.uint8)
        places = len(letters) - max(LENGTHS)
        hashed = letters[:places].astype(np.uint32)
        inside = np.ones(places, bool)
        buckets, starts = [], []
        for n in range(2, max(LENGTHS) + 1):
            last = letters[n - 1:n - 1 + places]
            if n > 2:
                inside &= letters[n - 2:n - 2 + places] != 32
            hashed = hashed * np.uint32(0x01000193) + last
            if n in LENGTHS:
                found = np.flatnonzero(inside)
                buckets.append((hashed[found] * np.uint32(0x9E3779B1)) >> np.uint32(32 - 18))
                starts.append(found)
        yield np.concatenate(buckets), (np.concatenate(starts) + at) // PASSAGE


def passage_scores(text: bytes, scores: np.ndarray) -> float:
    """Highest average of the n-gram scores over the text's passages."""
    best = 0.0 if not text else -np.inf
    for buckets, passages in n_grams(text):
        if len(buckets):
            passages = passages - passages[0] if passages.min() == passages[0] else passages - passages.min()
            number = np.bincount(passages)
            total = np.bincount(passages, scores[buckets])
            best = max(best, float((total / (number + PRIOR))[number > 0].max()))
    return best if np.isfinite(best) else 0.0


def train(texts: list[bytes], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """The vector of every n-gram bucket, the softmax's weights and its intercept, from labelled texts.

    Vectors and weights start at random and descend the same loss, each along
    its own gradient. N-grams that no text holds have no part in any score. Of
    two classes only the difference of the softmax's rows matters, so one row
    is kept. In each step a text is represented by its passage that scores highest.
    """
    if len(np.unique(toxic)) < 2:
        return np.zeros((BUCKETS, WIDTH), np.float32), np.zeros(WIDTH, np.float32), 4.0 if toxic.sum() > 0 else -4.0
    # Four-byte numbers throughout: these arrays are most of the memory taken.
    buckets, passages, first = [], [], [0]
    for text in texts:
        found, places = (np.concatenate(x) for x in zip(*n_grams(text)))
        buckets.append(found.astype(np.int32))
        passages.append((places + first[-1]).astype(np.int32))
        first.append(first[-1] + int(places.max(initial=0)) + 1)
    buckets, passages, first = map(np.concatenate, (buckets, passages, [first]))
    lengths = np.diff(first)
    number = np.bincount(passages, minlength=first[-1]) + PRIOR
    share = 0.5 / np.where(toxic == 1, toxic.mean(), 1 - toxic.mean()) / len(toxic)

    # Only buckets that occur are trained.
    used = np.flatnonzero(np.bincount(buckets, minlength=BUCKETS))
    places = np.zeros(BUCKETS, np.int32)
    places[used] = np.arange(len(used))
    buckets = places[buckets]

    random = np.random.default_rng(SEED)
    vectors = random.normal(scale=START, size=(len(used), WIDTH)).astype(np.float32)
    weights, intercept = random.normal(scale=WIDTH ** -0.5, size=WIDTH).astype(np.float32), 0.0
    moved, turned = np.full(vectors.shape, 1e-12, np.float32), np.full(WIDTH, 1e-12, np.float32)
    for step in range(STEPS):
        means = np.bincount(passages, (vectors @ weights)[buckets], minlength=first[-1]) / number
        if step:
            top = np.array([a + means[a:b].argmax() for a, b in zip(first, first[1:])])
            chosen = np.zeros(first[-1])
            chosen[top] = 1.0
        else:
            chosen = np.repeat(1.0 / lengths, lengths)
        at = np.add.reduceat(means * chosen, first[:-1]) + intercept
        error = (1.0 / (1.0 + np.exp(-np.clip(at, -30, 30))) - toxic) * share
        each = np.repeat(error, lengths) * chosen / number
        slope = np.bincount(buckets, each[passages], minlength=len(used)).astype(np.float32)
        pull = vectors.T @ slope
        push = np.outer(slope, weights)
        moved += push ** 2
        vectors -= RATE * push / np.sqrt(moved + 0.01 * moved.max())
        turned += pull ** 2
        weights -= TURN * pull / np.sqrt(turned)
        intercept -= 2.0 * error.sum()
    table = np.zeros((BUCKETS, WIDTH), np.float32)
    table[used] = vectors
    return table, weights, intercept


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by checksum of the id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_texts(documents: DataFrame, labels: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """A bounded sample of labelled texts outside the held-out fifth, as many of each label.

    A text of more than ``SAMPLE_BYTES`` is represented by that much of it, in
    stretches at equal distances from its start to its end.
    """
    usable = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    order = lambda df: df.orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id").limit(SAMPLE)
    whole, number = F.col("text").cast("binary"), SAMPLE_BYTES // STRETCH
    stretches = F.transform(F.sequence(F.lit(0), F.lit(number - 1)), lambda k: F.substring(
        whole, F.floor((F.length(whole) - STRETCH) * k / (number - 1)).cast("int") + 1, F.lit(STRETCH)))
    texts = documents.where(F.octet_length("text") > 0).select(
        "doc_id", F.when(F.length(whole) <= SAMPLE_BYTES, whole).otherwise(
            F.aggregate(stretches, F.lit(b""), lambda text, stretch: F.concat(text, stretch))).alias("text"))
    found = []
    for label in (0, 1):
        chosen = order(usable.where(F.col("toxic") == label))
        rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").limit(SAMPLE).collect()
        found += [(bytes(r["text"]), label) for r in rows]
    return [t for t, _ in found], np.array([label for _, label in found], float)


def with_scores(documents: DataFrame, scores: np.ndarray, intercept: float) -> DataFrame:
    """doc_id and toxicity ``score`` of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(scores)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            at = np.array([passage_scores(t.as_py() or b"", table) for t in batch.column(1)], float) + intercept
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(1.0 / (1.0 + np.exp(-np.clip(at, -500, 500))))], names=["doc_id", "score"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(score, f"doc_id {kind}, score double")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, and whether it was held out from training.

    Null and empty texts get the score of a text without any known n-gram.
    Documents with two labels count for both. Without labels of both kinds
    every score is the same.
    """
    documents = read(spark, folder, "documents")
    vectors, weights, intercept = train(*training_texts(documents, read(spark, folder, "labels")))
    # A passage's average vector times the weights is the average of its n-grams' products.
    return with_scores(documents, vectors @ weights, intercept).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
