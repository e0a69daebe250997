"""Line removal, dataset manifest and whitening against plain Python, on small made-up tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from fleetlens.llm import manifest, repeated_lines, whitening

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# Made-up lines: menus, notices, white space of several kinds, letters beyond ASCII.
LINES = ["Home | About us | Contact | Help", "  home | about us | contact | HELP \t", "short menu", "", "   ",
         "All rights reserved by nobody", "ÄÖÜ äöü ÄÖÜ äöü ÄÖÜ", "ÄÖÜ äöü ÄÖÜ äöü ÄÖ", "\x0b\x0cAll rights reserved by nobody\r",
         " All rights reserved by nobody", "exactly twenty chars", "nineteen characters", "😀" * 20, "😀" * 19]


def made_up_documents(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = [(i * 7 % n if i else None, "\n".join(rng.choice([*LINES, f"line {rng.random()} of its own"])
                                                for _ in range(rng.randint(0, 12))),
             rng.choice(["en", "de", None]), rng.choice(["web", "web", "web", "books", "Übung", "", None]),
             rng.choice([None, 3])) for i in range(n)]
    return rows + [(n + 1, None, "en", "web", 0), (n + 2, "", "en", "alone", 0), (5, rows[5][1], "en", "web", 1)] + [rows[9]] * 2


def lines_by_hand(rows):
    key = lambda line: lower(line.strip("\x20\x09\x0a\x0b\x0c\x0d"))
    least = -math.inf
    holders = defaultdict(list)
    for doc_id, text, *_ in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k].append(least if doc_id is None else doc_id)
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        own = least if doc_id is None else doc_id
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == own]
        yield doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)


order = lambda row: tuple((v is not None, v) for v in row)


@pytest.mark.parametrize("shard_lines,part_probes", [(1 << 16, 1 << 22), (8, 20)])
def test_repeated_lines_as_by_hand(spark, monkeypatch, shard_lines, part_probes):
    monkeypatch.setattr(repeated_lines, "SHARD_LINES", shard_lines)
    monkeypatch.setattr(repeated_lines, "PART_PROBES", part_probes)
    rows = made_up_documents(150, 1)
    got = repeated_lines.without_repeated_lines(spark.createDataFrame(rows, DOCUMENTS)).collect()
    got = sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in got), key=order)
    assert got == sorted(lines_by_hand(rows), key=order)
    assert sum(r[2] for r in got) > 100


def test_repeated_lines_of_clashing_columns_and_empty_tables(spark):
    clashing = DOCUMENTS + ", document string, repeated int, n_lines int, n_dropped int, high int"
    out = repeated_lines.without_repeated_lines(
        spark.createDataFrame([(i, LINES[0], "en", "web", 1, "x", 2, 3, 4, 5) for i in range(3)], clashing))
    assert [tuple(r)[5:] for r in out.orderBy("doc_id").collect()] == [("x", 2, 3, 4, 5, 1, 1)] * 2 + [("x", 2, 3, 4, 5, 1, 0)]
    assert repeated_lines.without_repeated_lines(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_a_very_long_text_loses_its_lines(spark):
    menu = "\n".join(f"entry {i} of a very long menu" for i in range(50_000))
    out = repeated_lines.without_repeated_lines(spark.createDataFrame([(i, menu, "en", "web", 1) for i in range(3)], DOCUMENTS))
    assert [(r.n_lines, r.n_dropped) for r in out.orderBy("doc_id").collect()] == [(50_000, 50_000)] * 2 + [(50_000, 0)]


def test_every_line_has_a_place_of_its_own():
    rng = np.random.default_rng(3)
    high, low = rng.integers(-2 ** 63, 2 ** 63 - 1, 5000), rng.integers(0, 2 ** 32, 5000)
    high[1:4] = high[0]      # equal hashes, different fingerprints
    bits, sizes = repeated_lines.perfect_hash(high, low)
    assert sorted(repeated_lines.looked_up(bits, sizes, high, low)) == list(range(5000))


def leaf_by_hand(doc_id, text, lang, source, n_chars):
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return sha256("".join(values))


def tree_by_hand(nodes):
    """Top of a list of hashes, and for each the hashes before and after it, level by level."""
    paths, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents = []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for k, below in enumerate(owners[at:at + 16]):
                for i in below:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1:])))
            parents.append((sha256("".join(run)), sum(owners[at:at + 16], [])))
        nodes, owners = map(list, zip(*parents))
    return nodes[0], paths


def manifest_by_hand(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row[3]].append((row[0] is not None, row[0], leaf_by_hand(*row)))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree_by_hand([leaf for *_, leaf in sorted(sources[s])]) for s in names}
    root, above = tree_by_hand([trees[s][0] for s in names])
    for s, upper in zip(names, above):
        for (_, doc_id, leaf), path in zip(sorted(sources[s]), trees[s][1]):
            yield doc_id, s, leaf, trees[s][0], root, tuple(path + upper)


@pytest.mark.parametrize("digits", [1, 2, 3])
@pytest.mark.parametrize("n", [40, 700])
def test_manifest_as_by_hand(spark, monkeypatch, digits, n):
    monkeypatch.setattr(manifest, "DIGITS", digits)
    rows = made_up_documents(n, 2)
    got = manifest.manifest(spark.createDataFrame(rows, DOCUMENTS)).drop("changed_leaf").collect()
    got = [(*r[:-1], tuple(map(tuple, r.path))) for r in got]
    assert sorted(got, key=order) == sorted(manifest_by_hand(rows), key=order)


def test_a_changed_text_is_found(spark, scratch):
    rows = made_up_documents(60, 4)
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    got = manifest.verified_documents(spark, scratch).collect()
    tampered = lambda i, text: i is not None and zlib.crc32(str(i).encode()) % 5 == 0 and lower(text or "") != (text or "")
    assert sorted((r.doc_id is not None, r.doc_id, r.verified) for r in got) == sorted(
        (r[0] is not None, r[0], not tampered(r[0], r[1])) for r in rows)
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_manifest_of_one_document_and_of_none(spark):
    one = spark.createDataFrame([(1, "a", "en", "web", 1)], DOCUMENTS)
    row = manifest.manifest(one).first()
    assert row.leaf == row.subroot == row.root == leaf_by_hand(1, "a", "en", "web", 1) and row.path == []
    assert manifest.manifest(one.limit(0)).count() == 0


VECTORS = "vec_id long, embedding array<float>, n int"


def test_whitening_as_by_hand(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    vectors[50:60] = vectors[0]
    rows = [(i, [float(c) for c in v], 1) for i, v in enumerate(vectors)]
    # Unusable vectors of several kinds.
    odd = [(900, None, 1), (901, [], 1), (902, [None] * 20, 1), (903, [math.nan] * 20, 1), (904, [math.inf] * 20, 1),
           (905, [1.0], 1), (906, [1e30] * 20, 1)]
    got = whitening.whitened(spark.createDataFrame(rows + odd, VECTORS)).orderBy("vec_id").collect()

    steps = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(steps, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (steps - sums / n) @ directions[:, :-17:-1] / np.sqrt(variances[:-17:-1])
    actual = np.array([r.whitened for r in got])
    assert [r.vec_id for r in got] == list(range(300)) and {r.n for r in got} == {n} and n == 290
    assert np.allclose(actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-9)
    assert [r.deviation for r in got] == [int(((n * x - sums) ** 2).sum()) for x in steps]
    assert np.allclose(got[0].explained, variances[:-17:-1] / variances.sum()) and got[0].identity_error < 1e-9


def test_whitening_of_dependent_and_constant_dimensions(spark):
    rng = np.random.default_rng(2)
    base = rng.integers(-300, 300, (100, 2)) / 64
    rows = [(i, [float(a), float(b), float(a), 7.0, float(a + b)], 1) for i, (a, b) in enumerate(base)]
    got = whitening.whitened(spark.createDataFrame(rows, VECTORS)).collect()
    assert {len(r.whitened) for r in got} == {2} and got[0].identity_error < 1e-6


@pytest.mark.parametrize("rows", [[], [(1, None, 1)], [(1, [1.0, 2.0], 1)] * 3])
def test_whitening_without_variance(spark, rows):
    got = whitening.whitened(spark.createDataFrame(rows, VECTORS)).collect()
    assert [(r.vec_id, r.n, r.whitened) for r in got] == [(1, 1, [])] * (len(rows) if rows and rows[0][1] else 0)
