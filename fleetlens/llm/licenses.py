"""Find licence notices with an ordered table of signature rules.

A rule is tried only if the text holds its keyword. Where detections overlap,
one that lies inside another of higher priority is dropped: the short name of
a licence doesn't count again within its full notice.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm.tables import read

# Phrases that always count, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# ASCII letters in lower case, digits and all bytes of other letters; anything else is a space.
WORDS = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32
              for b in range(256))


class Rule(NamedTuple):
    label: str
    keyword: bytes
    pattern: re.Pattern


@cache
def rules() -> tuple[Rule, ...]:
    """The signature rules by falling priority, after a machine-readable tag for every label."""
    lines = files(__package__).joinpath("license_rules.txt").read_text("utf-8").splitlines()
    parts = [[p.strip() for p in line.split(" | ")] for line in lines if line and line[0] != "#"]
    whole = lambda pattern: re.compile(rf"(?<= )(?:{pattern})(?= )".encode())
    labels = dict.fromkeys(label for label, _, _ in parts)
    tag = lambda label: "spdx license identifier " + re.sub(r"[^a-z0-9]+", " ", label)
    tags = [Rule(label, b"spdx", whole(tag(label))) for label in sorted(labels, key=len, reverse=True)]
    return (*tags, *(Rule(label, keyword.encode(), whole(pattern)) for label, keyword, pattern in parts))


class Detection(NamedTuple):
    start: int
    end: int
    label: str


def detect(words: bytes) -> list[Detection]:
    """Detections in ``words`` (lower case, single spaces, one at each end), by priority."""
    found: list[Detection] = []
    # Detections of higher priority by start, with the farthest end of all up to each.
    starts: list[int] = []
    ends: list[int] = []
    for rule in rules():
        if rule.keyword not in words:
            continue
        # Matches of one rule don't overlap, so they are only held against earlier rules.
        new = []
        for match in rule.pattern.finditer(words):
            start, end = match.span()
            before = bisect_right(starts, start)
            if not before or ends[before - 1] < end:
                new.append(Detection(start, end, rule.label))
        if new:
            found += new
            by_start = sorted(found)
            starts, ends = [d.start for d in by_start], list(accumulate((d.end for d in by_start), max))
    return found


def phrases(words: bytes) -> list[tuple[int, str]]:
    """(place, label) of every phrase that always counts; places are word numbers from 0."""
    found = []
    for phrase, label in PHRASES.items():
        wanted = f" {phrase} ".encode()
        at, seen, number = words.find(wanted), 0, -1
        while at >= 0:
            number += words.count(b" ", seen, at + 1)
            found.append((number, label))
            seen = at + 1
            at = words.find(wanted, seen)
    return sorted(found)


def scanned(text: str | None) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels, score of one text."""
    each = (text or "").encode().translate(WORDS).split()
    words = b" " + b" ".join(each) + b" "
    base, found = phrases(words), detect(words)
    base_labels = {label for _, label in base}
    labels = base_labels | {d.label for d in found}
    # How much of the text is licence; any detection gives at least a half.
    covered = sum(d.end - d.start for d in found) / len(words)
    score = 0.5 + 0.5 * min(1.0, covered) if labels else 0.0
    return (len(each), len(base), base[0][0] if base else None, base[-1][0] if base else None,
            ",".join(sorted(base_labels)), ",".join(sorted(labels)), score)


def with_licences(documents: DataFrame) -> DataFrame:
    """What ``scanned`` finds in every document, with its doc_id."""
    kinds = {"n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
             "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scanned(text.as_py()) for text in batch.column(1)]
            columns = zip(*rows) if rows else [()] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds.values()))], names=["doc_id", *kinds])

    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {dict(documents.dtypes)['doc_id']}, n_words long, n_base long, first_word long, "
              "last_word long, base_labels string, labels string, score double")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document.

    Null and empty texts have no words and no labels. Repeated rows get equal results.
    """
    return with_licences(read(spark, folder, "documents"))
