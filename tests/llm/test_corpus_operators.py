"""Corpus operators against brute-force versions, round trips and odd rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import (graph, licenses, mixing, near_duplicates, neighbours, packing, pii,
                           quality, secret_scan, toxicity, urls)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string, base string"

# Made-up texts: odd ones first, then prose of varied length and a near copy.
PROSE = [" ".join(random.Random(i).choices("sun rain wind road tree house water stone light bird".split(), k=n))
         for i, n in enumerate((12, 40, 90, 300))]
TEXTS = [None, "", " \n\t ", "one", "Ünïcode wörds, ¿qué?", "\U0001F600 " * 30, "x" * 50_000, *PROSE, PROSE[3] + " end"]


@pytest.fixture()
def documents(spark):
    """Every odd text, repeated rows, null keys, and columns that could clash with inner names."""
    rows = [(i, t, "en", "a" if i % 3 else None, len(t or ""), "x", "y") for i, t in enumerate(TEXTS)]
    rows += [rows[7], (None, PROSE[2], None, "b", None, None, None)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture()
def tables(documents, tmp_path):
    def write(name, df):
        df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return write


STAGES = [quality.keep_good, near_duplicates.keep_one_of_each, secret_scan.redact, mixing.mix]


@pytest.mark.parametrize("stage", STAGES)
def test_stages_keep_columns_and_take_odd_and_empty_tables(spark, documents, stage):
    assert stage(documents).columns == documents.columns
    stage(documents).collect()
    assert stage(spark.createDataFrame([], DOCUMENTS)).collect() == []


@pytest.mark.parametrize("query", [
    secret_scan.secret_spans, packing.packed_sequences, pii.surrogate_texts, licenses.licence_scan,
    quality.quality_verdicts, near_duplicates.near_duplicate_groups, mixing.mixed_sizes])
def test_queries_return_every_row_of_odd_and_empty_tables(spark, documents, tables, tmp_path, query):
    folder = tables("documents", documents)
    got = query(spark, folder)
    count = got.where("piece = 0").count() if "piece" in got.columns else got.count()
    assert count == documents.count()
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert query(spark, f"{tmp_path}/none").collect() == []


def test_quality_statistics_equal_direct_counts(spark):
    texts = [t for t in TEXTS] + ["a b c d e f a b c d e f", "# x\n# x\n\n# x\ny |", " ".join("ab" * 40)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in quality.with_statistics(df).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_outliers_are_rejected_and_ordinary_documents_kept(spark):
    rows = [(i, " ".join(random.Random(i).choices([f"w{k}" * (1 + k % 3) for k in range(500)], k=100)), "en", "a", 0) for i in range(200)]
    rows += [(1000 + i, " ".join(f"{w}###" for w in rows[i][1].split()), "en", "a", 0) for i in range(20)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")).collect()}
    assert kept == set(range(200))


def test_components_of_chains_stars_and_rings(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    ring = [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    roots = {r.node: r.root for r in graph.components(spark.createDataFrame(chain + star + ring, "a long, b long")).collect()}
    groups = [{roots[n] for n in part} for part in (range(41), range(100, 160), range(200, 209))]
    assert [len(g) for g in groups] == [1, 1, 1] and len(set().union(*groups)) == 3 and len(roots) == 110


@pytest.mark.parametrize("bits,crowded", [(0, 64), (1, 64), (2, 64), (2, 1)])
def test_fingerprint_links_equal_all_pairs(spark, bits, crowded):
    draw = random.Random(bits)
    values = {draw.getrandbits(64) for _ in range(60)}
    values |= {v ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) for v in list(values)[:40] for _ in range(3)} | {0, 1, 1 << 63}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    df = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in graph.components(near_duplicates.links(df, bits, crowded)).collect()}
    parent = {signed(v): signed(v) for v in values}
    def top(x):
        return x if parent[x] == x else top(parent[x])
    for a, b in itertools.combinations(values, 2):
        if (a ^ b).bit_count() <= bits:
            parent[top(signed(a))] = top(signed(b))
    wanted, found = {}, {}
    for v in parent:
        wanted.setdefault(top(v), set()).add(v)
        found.setdefault(roots.get(v, v), set()).add(v)
    assert sorted(map(sorted, wanted.values())) == sorted(map(sorted, found.values()))


def test_random_tokens_are_found_and_words_are_not(spark):
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    tokens = ["".join(random.Random(i).choices(letters, k=64)) for i in range(20)]  # made-up credentials
    words = ["Donaudampfschifffahrtsgesellschaftskapitaen", "internationalization_of_organizations_and_institutions"]
    rows = [(i, f"see {t} here") for i, t in enumerate(tokens + words)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secret_scan.redact(df).collect()}
    assert sum(clean[i] == "see [secret] here" for i in range(20)) >= 18
    assert [clean[20], clean[21]] == [f"see {w} here" for w in words]


@pytest.mark.parametrize("length", [24, 32, 40])
def test_single_random_keys_are_found_among_many_ordinary_tokens(spark, length):
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = "".join(random.Random(length).choices(letters, k=length))  # made-up credential
    parts = "news article archive summer garden market update report windows guide review public history letter".split()
    draw = random.Random(1)
    join = lambda words: draw.choice(["/".join, "_".join, "-".join, lambda w: "".join(x.title() for x in w)])(words)
    words = [join(draw.choices(parts, k=length // 5 + 1)) + draw.choice(["", "/2024/03", "-17"]) for _ in range(3000)]
    df = spark.createDataFrame([(i, f"see {t} here") for i, t in enumerate([key, *words])], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in secret_scan.redact(df).collect()}
    assert clean == {0: "see [secret] here"} | {i: f"see {w} here" for i, w in enumerate(words, 1)}


def test_known_secrets_are_cut_out_whole(spark):
    texts = ['é password = "abcdef12" x', "token: abc", "AKIA" + "Z9" * 8 + " " + "0f" * 12]  # made-up credentials
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in secret_scan.redact(df).orderBy("doc_id").collect()] == [
        'é [secret]" x', "token: abc", "[secret] [secret]"]


def spans_by_hand(text):
    """Known secrets of a text as kind:start:end, by start and then by kind."""
    kinds = [("assign", r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", 6),
             ("access", "AKIA[A-Z0-9]+", 20), ("hex", "[0-9a-f]+", 24)]
    found = [(m.start(), k, m.end()) for k, (_, pattern, least) in enumerate(kinds)
             for m in re.finditer(pattern, text or "", re.A) if len(m[m.lastindex or 0]) >= least]
    return ",".join(f"{kinds[k][0]}:{start}:{end}" for start, k, end in sorted(found))


def test_known_secrets_as_by_hand(spark, tables):
    # Made-up credentials between ordinary words; some texts hold more of them than are added up in one block.
    draw = random.Random(6)
    parts = ["sun", "é", "\U0001F600", "password: abc", "Token='abcdef'", "api_key=x1/y2+z3", "secret =  0123456789abcdef0123456789abcdef",
             "AKIA" + "A1B2" * 4, "AKIA123", "0f" * 12, "0f" * 11, "APIKEY:AKIA" + "Z" * 20, "passwd=", '"token": "a.b-c_d="', "\n"]
    rows = [(i, " ".join(draw.choices(parts, k=n))) for i, n in enumerate([0, 1, 5, 20, 100, 700, 700, 3000] * 3)] + [(99, None)]
    got = secret_scan.secret_spans(spark, tables("documents", spark.createDataFrame(rows, "doc_id long, text string"))).collect()
    for row in got:
        spans = spans_by_hand(dict(rows)[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [spans.count(k) for k in ("assign", "access", "hex")]
        assert set(filter(None, spans.split(","))) <= set(row.spans.split(","))


def test_a_text_with_very_many_secrets(spark):
    text = " ".join(["0123456789abcdef01234567"] * 60_000)      # made-up keys
    row = spark.createDataFrame([(text,)], "text string").select(secret_scan.placed(F.col("text"), secret_scan.HEX).alias("s")).first()
    assert [(s.start, s.end) for s in row.s] == [(25 * i, 25 * i + 24) for i in range(60_000)]


def test_packing_round_trip(spark, documents):
    import os
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    known = documents.where("doc_id is not null").distinct()
    pieces = packing.packed(packing.tokenized(known, folder, 64, with_ids=True), 64).collect()
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for row in known.collect():
        own = sorted((p for p in pieces if p.doc_id == row.doc_id), key=lambda p: p.piece)
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert list(itertools.chain(*(p.ids for p in own))) == ids
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and len(p.ids) == p.length for p in own)
        assert all(p.length == 64 for p in own[1:])
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        ends = list(itertools.accumulate((n for _, n in sorted(parts)), initial=0))
        assert [at for at, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 64


def test_token_ids_of_very_long_runs():
    import os
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer, encoding = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), packing.load_encoding(folder)
    space = " " * 150_000
    for text in (f"a{space}b", f"a{space}", f"{space}\n", f"\n\t{space}\nb {space}!", f"a{space}<|endoftext|>{space}\u00a0c",
                 f"{space}\x1cb", " " * 1_200_000 + "b", "a" * 1_200_000, "!" * 1_200_000, "1 " * 600_000):
        assert packing.token_ids(encoding, text) == tokenizer.encode(text, add_special_tokens=False).ids, text[-20:]


def test_best_fit_fills_sequences():
    counts = {n: 50 + n % 7 for n in range(1, 101)}
    places = packing.best_fit(counts, 100)
    assert sum(p[2] for p in places) == sum(counts.values())
    used = max(first + number for _, _, number, first, _ in places)
    assert used <= 1.01 * sum(n * c for n, c in counts.items()) / 100 + 1


def test_mix_reaches_targets_and_repeats(spark):
    draw = random.Random(3)
    rows = [(i, "abc"[i % 3], draw.choice((5, 20, 100, 400))) for i in range(3000)]
    df = spark.createDataFrame(rows, "row_key long, source string, size long")
    first = mixing.copies(df, block=200, fan_in=3).collect()
    assert sorted(first) == sorted(mixing.copies(df, block=200, fan_in=3).collect())
    total = sum(r[2] for r in rows)
    for source, weight in zip("abc", (1, 2, 3)):
        own = [r for r in first if r.source == source]
        assert own[0].target == pytest.approx(total * weight / 6)
        assert sum(r.copies * r["size"] for r in own) == pytest.approx(own[0].target, abs=400)
        assert max(r.copies for r in own) <= 3


def test_settling_keeps_expected_fractions():
    # The last few documents of a block make up for the others, so they are left out here.
    size, random_ = np.array([90.0, 50, 30, 20, 10, 10, *[5] * 60]), np.random.default_rng(1)
    taken = np.mean([mixing.settle_block(size, 0.5, random_.random(len(size))) for _ in range(4000)], axis=0)
    assert np.abs(taken[:50] - 0.5).max() < 0.06


def test_nearest_vectors_against_all_products(spark, tables):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 24)).astype(np.float32)
    vectors[300:420] = vectors[300]  # many equal vectors: ties go to smaller ids
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(1000, None, "x"), (1020, [0.0] * 24, "x"), (1040, [float("nan")] * 24, "x"), (None, vectors[0].tolist(), "x"), rows[5]]
    got = {}
    for r in neighbours.nearest_vectors(spark, tables("embeddings", spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, list string"))).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 600, 20))
    exact, found = vectors.astype(float), 0
    for query, ranked in got.items():
        scores = exact @ exact[query]
        wanted = [i for i in np.lexsort((np.arange(600), -np.round(scores, 9))) if i != query][:20]
        found += len(set(wanted) & {v for v, _ in ranked.values()})
        assert sorted(ranked) == list(range(1, 21))
        assert all(score == pytest.approx(scores[v], abs=1e-9) for v, score in ranked.values())
    assert found >= 0.9 * 20 * len(got)


def test_url_rules_and_templates(spark, tables):
    cases = {"http://WWW.example.com/en/1?x": ("www.example.com/en/", "allow"), "http://a.example.com/en/2": ("example.com/en/", "block"),
             "https://x.net/es/#a": ("net/es/", "block"), "http://com/": ("com/", "allow"), "http://b.com": (None, "allow"),
             None: (None, "allow"), "nothing": (None, "allow")}
    df = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judged_urls(spark, tables("pages", df)).collect()}
    assert got == dict(enumerate(cases.values()))


def test_template_purity_blocks_unlabelled_urls(spark):
    rows = [("h", f"/{part}/{i}", label if i % 2 else None) for part, label in (("ads", "block"), ("news", "allow"), ("new", None)) for i in range(200)]
    found = urls.with_templates(spark.createDataFrame(rows, "host string, path string, label string"))
    verdicts = {r.template: r.template_verdict for r in urls.template_verdicts(found).collect()}
    assert verdicts == {"/ads/*": "block", "/news/*": "allow", "/new/*": "allow"}


def test_rare_fixed_segments_are_judged_apart(spark, tables):
    cases = [f"http://a.net/{part}/{i}" for part in ("es", "fr", "de") for i in range(4)]
    df = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: r.verdict for r in urls.judged_urls(spark, tables("pages", df)).collect()}
    assert got == {i: "allow" if "/de/" in u else "block" for i, u in enumerate(cases)}


def test_deep_segments_are_judged_apart_and_slugs_are_not(spark):
    slug = lambda i: "".join("abcdefghij"[int(d)] for d in str(1000 + i))
    rows = [("h", f"/a/b/c/{i}/{part}/{slug(i)}", label if i % 2 else None)
            for part, label in (("ads", "block"), ("news", "allow")) for i in range(200)] + [("h", "/x" * 300, None)]
    found = urls.with_templates(spark.createDataFrame(rows, "host string, path string, label string"))
    verdicts = {r.template: r.template_verdict for r in urls.template_verdicts(found).collect()}
    assert verdicts == {"/a/b/c/*/ads/*": "block", "/a/b/c/*/news/*": "allow", "/x" * 300: "allow"}


def test_misspelt_words_share_their_score():
    draw = random.Random(4)
    clean = lambda: " ".join(draw.choices(PROSE[3].split() + ["market", "letter", "window", "garden"], k=60))
    bad = [clean() + f" {w} " + clean() for w in ("horrible", "disgusting", "worthless") for _ in range(40)]
    texts = [t.encode() for t in bad + [clean() for _ in range(120)]]
    vectors, weights, intercept = toxicity.train(texts, np.repeat([1.0, 0.0], 120))
    sizes = np.linalg.svd(vectors, compute_uv=False)
    assert sizes[1] > 0.05 * sizes[0]        # the vectors don't all lie on one line
    scores = vectors @ weights
    judge = lambda text: toxicity.passage_scores(text.encode(), scores) + intercept > 0
    assert judge("garden window disgustingg letter") and judge("a horribble market")
    assert not judge("garden window letter market sun rain") and not judge("")


def test_toxicity_of_documents_held_out(spark, tables):
    # Made-up texts, some of them long: every third holds an insult, once.
    draw = random.Random(8)
    words = "sun rain wind road tree house water stone light bird market letter window garden".split()
    rows = []
    for i in range(600):
        text = draw.choices(words, k=6000 if i % 50 == 0 else draw.randint(20, 200))
        if i % 3 == 0:
            text[::40] = ["you disgusting worthless idiot"] * len(text[::40])
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    tables("documents", spark.createDataFrame([r[:2] for r in rows] + [(600, None), (601, "")], "doc_id long, text string"))
    folder = tables("labels", spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int"))
    got = {r.doc_id: r for r in toxicity.toxicity_scores(spark, folder).collect()}
    assert len(got) == 602 and got[600].score == got[601].score
    held = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 5 == 0]
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i in got)
    assert np.mean([got[i].predicted == toxic for i, _, toxic in held]) > 0.97


def test_toxicity_without_documents_or_labels(spark, tables):
    tables("documents", spark.createDataFrame([], "doc_id long, text string"))
    folder = tables("labels", spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.toxicity_scores(spark, folder).collect() == []


def test_surrogates_keep_format_and_stay_apart():
    key = b"k" * 32
    text = "Mr. Smith (Emily Smith, anna@mail.org, +1 (523) 555-1055, 10.0.0.7, 4111 1111 1111 1111), Иван Петров"  # made up
    new, found = pii.replaced(text, key)
    assert re.sub(r"\w", "x", new.replace(".", "")).count("x") > 60 and {k for k, _, _ in found} == {"person", "email", "phone", "ip", "card"}
    assert all(value not in new for _, value, _ in found)
    assert new == pii.replaced(text, key)[0] != pii.replaced(text, b"other")[0]
    smith = [s.split()[-1] for k, v, s in found if v.endswith("Smith")]
    assert len(smith) == 2 and smith[0] == smith[1]
    assert pii.luhn(re.sub(r"\D", "", next(s for k, _, s in found if k == "card")))
    values = [f"{a}{b}@x.org" for a in "abcdefgh" for b in "0123456789"]
    assert len({pii.email(v, key) for v in values}) == len(values)


@pytest.mark.parametrize("number", [
    "+15551234567", "5551234567", "+49 30 12345678", "+33 1 23 45 67 89", "0033 1 23 45 67 89", "+49 (0)30 123456-78",
    "01 23 45 67 89", "030 12345678", "0171/1234567", "(089) 123456", "01701234567", "612 34 56 78", "91 123 45 67", "612345678"])
def test_phone_numbers_of_all_corpus_languages_are_replaced(number):
    text, found = pii.replaced(f"a {number}, b", b"k" * 32)  # made-up numbers
    assert [(k, v) for k, v, _ in found] == [("phone", number)] and number not in text
    assert re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"a {number}, b")
    assert text.startswith("a " + pii.COUNTRY.match(number)[0])


def test_dates_and_amounts_are_no_phone_numbers():
    text = "on 2024-03-05 or 05.03.2024 at 12:30:15, 1,234,567.89 of 1709600000 and 3.14159265358"
    assert pii.replaced(text, b"k" * 32) == (text, [])


@pytest.mark.parametrize("name", [
    "Kevin Brown", "Emma Wilson", "Frau Müller", "Herr Dr. Schäfer", "Mme Lefèvre", "M. Dupont", "Señora Ibáñez",
    "Jean-Pierre Moreau", "Emma J. Wilson", "Hans von Stein", "Anna Maria Huber"])
def test_names_are_found_and_their_lone_parts_follow(name):
    last = name.split()[-1]
    text, found = pii.replaced(f"Yesterday {name} came. Later {last} left, and {last}'s car too.", b"k" * 32)  # made up
    new = found[0][2].split()[-1]
    assert found[0][:2] == ("person", name) and last not in text
    assert text == f"Yesterday {found[0][2]} came. Later {new} left, and {new}'s car too."


def test_lone_given_names_follow_and_words_stay():
    text, found = pii.replaced("Emily Smith sang. Emily and Smith rest by the Blue River, says Élan vital.", b"k" * 32)  # made up
    first, last = found[0][2].split()
    assert text == f"{first} {last} sang. {first} and {last} rest by the Blue River, says Élan vital."
    assert all(pii.person(name, b"k" * 32) != name for name in pii.NAMES)


def test_names_in_other_case_are_replaced():
    text, found = pii.replaced("Dr. Emma Smith met EMMA SMITH and emma smith; a smith has SMITH's iron.", b"k" * 32)  # made up
    first, last = found[0][2].split()[1:]
    assert text == (f"Dr. {first} {last} met {first.upper()} {last.upper()} and {first.lower()} {last.lower()}; "
                    f"a smith has {last.upper()}'s iron.")


def test_listed_names_change_places_in_a_keyed_order():
    for names in {pii.NAMES[n] for n in pii.NAMES}:
        one, other = ([pii.name(n, key) for n in names] for key in (b"a" * 32, b"b" * 32))
        assert sorted(one) == sorted(names) == sorted(other) and one != other
        steps = {(names.index(new) - at) % len(names) for at, new in enumerate(one)}
        assert 0 not in steps and len(steps) > 3        # one known pair doesn't give away the others
    assert not {pii.name(f"{a}{b}{c}a", b"a" * 32) for a in "BCDFGLMNPRST" for b in "aeiou" for c in "bcdfglmnrst"
                if f"{a}{b}{c}a" not in pii.NAMES} & set(pii.NAMES)


def test_colliding_surrogates_are_dealt_anew(spark, tables, monkeypatch):
    # Made-up texts; under the first key all names become one.
    plain = pii.person
    first = pii.hashlib.blake2b(pii.hashlib.blake2b(b"x").digest() + b"person").digest()
    monkeypatch.setitem(pii.RULES, "person", lambda value, key: "Mr Same" if key == first else plain(value, key))
    folder = tables("documents", spark.createDataFrame([(1, "Mr Brown"), (2, "Mr Green"), (3, None)], "doc_id long, text string"))
    texts = [r.text for r in pii.surrogate_texts(spark, folder, "x").orderBy("doc_id").collect()]
    assert len(set(texts)) == 3 and texts[2] is None and not {"Mr Same", "Mr Brown", "Mr Green"} & set(texts)


@pytest.mark.parametrize("name", ["王伟", "محمد", "דוד", "김민준", "राम", "Öğüş"])
def test_names_in_any_script_are_replaced(name):
    text, found = pii.replaced(f"Dr. {name}", b"k" * 32)  # made up
    assert name not in text and len(text) == len(f"Dr. {name}") and len(found) == 1


def test_values_that_stay_are_not_counted(monkeypatch):
    monkeypatch.setitem(pii.RULES, "person", lambda text, key: text)
    assert pii.replaced("Dr. Smith", b"k" * 32) == ("Dr. Smith", [])  # made up


def test_detections_inside_others_are_found_at_any_number():
    text = b" " + b"licensed under the apache license version 2.0 and the mit license or cc by 4.0 of the gnu gpl " * 300
    kept = []
    for rule in licenses.rules():
        if rule.keyword in text:
            kept += [licenses.Detection(*m.span(), rule.label) for m in rule.pattern.finditer(text)
                     if not any(d.start <= m.start() and m.end() <= d.end for d in kept)]
    assert licenses.detect(text) == kept and len(kept) >= 600


def test_licence_names_inside_notices_count_once():
    row = licenses.scanned("Licensed under the Apache License, Version 2.0. See the MIT licence. Or CC-BY 4.0")
    assert row[1:6] == (2, 3, 13, "apache,cc-by", "apache,apache-2.0,cc-by,cc-by-4.0")
    assert len(licenses.rules()) > 200
    assert [d.label for d in licenses.detect(b" spdx license identifier gpl 3 0 or later ")] == ["gpl-3.0-or-later"]
