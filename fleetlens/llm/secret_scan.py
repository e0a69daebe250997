"""Find secrets in text: known forms, and tokens that are random by a battery of tests.

Known forms are credential assignments, access keys and long hexadecimal
runs. Any other long token is tested as a string of symbols from the smallest
encoding that holds it: chi-squared for even use of the alphabet, the number
of runs of low and high symbols, and the correlation of neighbours. A token
that passes looks random. Ordinary words can pass too if they are short, so
the probability of the token under ordinary text is bounded as well: by its
letters and their repeats, and by how its neighbouring symbols follow each
other, where digits among letters, changes of case and rare pairs of letters
speak against words. The false-discovery rate over all tokens of similar
length is kept below a limit.

Everything runs as DataFrame expressions on the text's own row.
"""

from __future__ import annotations

from math import log10

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import free_name, read, stage

# Known forms, in the order that spans with the same start are listed.
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LEAST_VALUE = 6
KINDS = ("assign", "access", "hex", "random")

# A known form, or else a token to test: the third group.
TOKEN = rf"{ASSIGN}|(?-i:{ACCESS}|(?<![0-9a-z]){HEX}(?![0-9a-z])|([A-Za-z0-9+/_-]{{20,}}))"

# Encodings by number of symbols, and the share of ordinary text's letters that each holds.
ALPHABETS = (
    ("0123456789", 0.05),
    ("0123456789abcdef", 0.36),
    ("0123456789ABCDEF", 0.36),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.95),
    ("0123456789abcdefghijklmnopqrstuvwxyz", 1.0),
    ("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1.0),
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_", 1.0),
)
SYMBOLS = ALPHABETS[-1][0]

# How ordinary long tokens (words, names in code, paths) go on: from a lower-case letter, a capital,
# a digit or a separator to each of these.
KINDS_OF_SYMBOL = "aA0-"
MOVES = ((0.80, 0.06, 0.05, 0.09), (0.45, 0.40, 0.08, 0.07), (0.12, 0.08, 0.68, 0.12), (0.60, 0.17, 0.18, 0.05))
# For each letter from a to z, how rare every next letter is in English, German, French and Spanish:
# minus three times the decimal logarithm of its share.
RARITY = (
    "94448647466343957333458868 37782878339248489356498948 39683992494589289473599989 38851888389688389667488879 "
    "46445566477442857234667487 38883379199487289445499968 48791877298563569356399979 28881887399465499454599988 "
    "55343548987442366433859696 49970988789999289989499999 37972669399594289733598987 37752769299388368754478959 "
    "24882989298737339867599999 47433538495674378743458976 84547568687432648233365888 29563676599389349363399979 "
    "99999999999899989999099999 36551747395645478444566956 48472764396768447832477958 38572783298778369345597856 "
    "55563568489342749333969689 29991989399989299678899999 38982893299694399378599899 48373796299877629882699589 "
    "47674779498534239933686979 38881898497698588984285977"
).split()
PAIR_RATE = 0.065          # chance that two letters of ordinary text are equal
LEAST_RANDOM = 0.001       # combined probability below which a token isn't random
LENGTHS = (32, 64)         # limits between the length classes of the discovery control
FALSE_SHARE = 0.01         # expected share of ordinary tokens among those reported
BLOCK = 256                # matches whose places are added up together
MOST_EVIDENCE = 30         # powers of ten of evidence that are told apart


def steps() -> list[float]:
    """Decimal logarithm of the chance that ordinary text goes from one of ``SYMBOLS`` to another, row by row."""
    shares = [[10 ** (-int(n) / 3) for n in row] for row in RARITY]
    kind = lambda c: KINDS_OF_SYMBOL.index("a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-")
    place = lambda c: ord(c.lower()) - ord("a")

    def chance(a: str, b: str) -> float:
        if not b.isalpha():
            within = 1 / 10 if b.isdigit() else 1 / 4
        elif not a.isalpha() or (a.islower() and b.isupper()):
            within = 1 / 26        # a new word
        else:
            within = shares[place(a)][place(b)] / sum(shares[place(a)])
        return MOVES[kind(a)][kind(b)] * within

    return [round(log10(chance(a, b)), 3) for a in SYMBOLS for b in SYMBOLS]


def placed(text: Column, pattern: str, groups: tuple[int, ...] = ()) -> Column:
    """Matches of ``pattern`` as structs of start, end (code points) and the given groups.

    The text between matches and the matches themselves add up to the places.
    They are added up in blocks, and so are the blocks: a running list over all
    matches would be copied for each of them. Splitting is only done for texts
    with a match.
    """
    match = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.slice(F.split(text, pattern, -1), F.lit(1), F.size(match)).alias("gap"), match.alias("match"),
        *[F.regexp_extract_all(text, F.lit(pattern), F.lit(g)).alias(f"g{g}") for g in groups])
    fields = "".join(f", g{g}: string" for g in groups)
    empty = F.array().cast(f"array<struct<start: int, end: int{fields}>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        found = F.struct(start.alias("start"), end.alias("end"),
                         *[part[f"g{g}"].alias(f"g{g}") for g in groups])
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    def add_up(some: Column) -> Column:
        return F.aggregate(some, F.struct(F.lit(0).alias("at"), empty.alias("found")), step)

    def block_start(starts: Column, block: Column) -> Column:
        return F.concat(starts, F.array(F.element_at(starts, -1) + block["at"]))

    def in_blocks(parts: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int"))
        return F.transform(numbers, lambda k: add_up(F.slice(parts, k * BLOCK + 1, F.lit(BLOCK))))

    def moved(blocks: Column) -> Column:
        starts = F.aggregate(blocks, F.array(F.lit(0)), block_start)
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), lambda block, at: F.transform(
            block["found"], lambda f: f.withField("start", f["start"] + at).withField("end", f["end"] + at))))

    # Each step is the only element of an array, so that the next one reads it without working it out again.
    many = F.get(F.transform(F.transform(F.array(parts), in_blocks), moved), F.lit(0))
    return (F.when(F.size(match) == 0, empty).when(F.size(match) <= BLOCK, add_up(parts)["found"]).otherwise(many))


def tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by the logistic approximation."""
    return 1.0 / (1.0 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def extended(tokens: Column, **fields) -> Column:
    """``tokens`` with more fields, each worked out once from the fields before it."""
    for name, rule in fields.items():
        tokens = F.transform(tokens, lambda t: t.withField(name, rule(t)))
    return tokens


def tested(tokens: Column) -> Column:
    """``tokens`` (start, end, token) with ``random``, whether the battery passes, and ``evidence``.

    ``evidence`` is a lower bound of minus the decimal logarithm of the
    probability that ordinary text gives such a token. It is the better of two
    bounds. One counts letters and their repeats. The other is how many times
    likelier the token is as random symbols than as ordinary text; ordinary
    text reaches a ratio of r with a probability of at most 1 / r.
    """
    # One constant, so that it is read once and not for every token.
    follows = F.split(F.lit(" ".join(map(str, steps()))), " ").cast("array<double>")

    def pick(what: int):
        def rule(t: Column) -> Column:
            out = F.when(F.lit(False), F.lit(ALPHABETS[0][what]))
            for alphabet in ALPHABETS[:-1]:
                out = out.when(F.length(F.translate(t["token"], alphabet[0], "")) == 0, F.lit(alphabet[what]))
            return out.otherwise(F.lit(ALPHABETS[-1][what]))
        return rule

    def symbols(alphabet):
        return lambda t: F.transform(F.filter(F.split(t["token"], ""), lambda c: c != ""),
                                     lambda c: F.instr(alphabet(t), c).cast("double"))

    total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
    neighbours = lambda t, rule, codes="codes": total(F.zip_with(
        F.slice(t[codes], F.lit(1), t["n"].cast("int") - 1), F.slice(t[codes], F.lit(2), t["n"].cast("int") - 1), rule))

    def squares(t: Column) -> Column:
        return total(F.transform(F.sequence(F.lit(1), t["k"].cast("int")), lambda i: F.pow(
            t["n"] - F.length(F.replace(t["token"], F.substring(t["alphabet"], i, F.lit(1)), F.lit(""))), F.lit(2.0))))

    def evenness(t: Column) -> Column:
        free = t["k"] - 1.0
        chi2 = t["squares"] * t["k"] / t["n"] - t["n"]
        return tail((F.pow(chi2 / free, F.lit(1 / 3)) - 1.0 + 2.0 / (9.0 * free)) / F.sqrt(2.0 / (9.0 * free)))

    def runs(t: Column) -> Column:
        changes = neighbours(t, lambda a, b: F.when((a > t["k"] / 2) != (b > t["k"] / 2), 1.0).otherwise(0.0))
        high = total(F.transform(t["codes"], lambda c: F.when(c > t["k"] / 2, 1.0).otherwise(0.0)))
        mean = 2.0 * high * (t["n"] - high) / t["n"]
        spread = F.sqrt(F.greatest(mean * (mean - 1.0) / (t["n"] - 1.0), F.lit(1e-9)))
        return 2.0 * tail(F.abs(changes - mean) / spread)

    def correlation(t: Column) -> Column:
        spread = total(F.transform(t["codes"], lambda c: (c - t["mean"]) * (c - t["mean"])))
        shared = neighbours(t, lambda a, b: (a - t["mean"]) * (b - t["mean"]))
        return F.when(spread == 0, 0.0).otherwise(
            2.0 * tail(F.abs(shared / spread + 1.0 / t["n"]) * F.sqrt(t["n"])))

    def random(t: Column) -> Column:
        # Fisher's sum of three logarithms is chi-squared with six degrees of freedom.
        half = -sum(F.log(F.greatest(t[p], F.lit(1e-300))) for p in ("evenness", "runs", "correlation"))
        return F.exp(-half) * (1.0 + half + half * half / 2.0) >= LEAST_RANDOM

    def evidence(t: Column) -> Column:
        expected = PAIR_RATE * t["n"] * (t["n"] - 1.0) / 2.0
        missing = F.greatest(expected - (t["squares"] - t["n"]) / 2.0, F.lit(0.0))
        letters = missing * missing / (4.0 * expected) - t["n"] * F.log(t["share"])
        ordinary = neighbours(t, lambda a, b: F.get(follows, ((a - 1) * len(SYMBOLS) + b - 1).cast("int")), "places")
        # Any of the alphabets could have been the source.
        ratio = -(t["n"] - 1.0) * F.log10(t["k"]) - log10(len(ALPHABETS)) - ordinary
        return F.least(F.floor(F.greatest(letters / F.log(F.lit(10.0)), ratio)), F.lit(MOST_EVIDENCE)).cast("int")

    full = extended(tokens, alphabet=pick(0), share=pick(1), n=lambda t: F.length(t["token"]).cast("double"),
                    k=lambda t: F.length(t["alphabet"]).cast("double"), codes=symbols(lambda t: t["alphabet"]),
                    places=symbols(lambda t: F.lit(SYMBOLS)), squares=squares,
                    mean=lambda t: total(t["codes"]) / t["n"], evenness=evenness, runs=runs, correlation=correlation, random=random, evidence=evidence)
    return F.transform(full, lambda t: F.struct(t["start"], t["end"], t["random"], t["evidence"]))


def length_class(t: Column) -> Column:
    return sum(((t["end"] - t["start"]) >= limit).cast("int") for limit in LENGTHS)


def with_spans(df: DataFrame, base: str, tokens: str, text: str = "text") -> DataFrame:
    """``df`` with the known secrets (start, kind number, end) as ``base`` and tested ``tokens``."""
    text = F.coalesce(text, F.lit(""))
    kind = lambda spans, number: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(number).alias("kind"), s["end"].alias("end")))
    assigned = F.filter(placed(text, ASSIGN, (2,)), lambda s: F.length(s["g2"]) >= LEAST_VALUE)
    known = F.sort_array(F.concat(kind(assigned, 0), kind(placed(text, ACCESS), 1), kind(placed(text, HEX), 2)))
    others = F.transform(F.filter(placed(text, TOKEN, (3,)), lambda s: F.length(s["g3"]) > 0),
                         lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["g3"].alias("token")))
    df = df.withColumns({base: known, tokens: others})
    return df.withColumn(tokens, tested(F.col(tokens)))


def evidence_limits(found: DataFrame, tokens: str = "tokens") -> list[int]:
    """Least evidence to report a token, for each length class.

    The lowest limit at which the ordinary tokens expected to reach it are at
    most the allowed share of all tokens that do. The corpus is reduced to one
    count per class and level of evidence.
    """
    each = found.select(F.explode(tokens).alias("t"))
    counts = {(r["c"], r["e"]): r["n"] for r in each.groupBy(
        length_class(F.col("t")).alias("c"), F.col("t.evidence").alias("e")).agg(F.count("*").alias("n")).collect()}
    limits = []
    for c in range(len(LENGTHS) + 1):
        at = {e: n for (k, e), n in counts.items() if k == c}
        enough = (e for e in range(1, MOST_EVIDENCE + 1)
                  if 0 < sum(at.values()) * 10.0 ** -e <= FALSE_SHARE * sum(n for x, n in at.items() if x >= e))
        limits.append(next(enough, MOST_EVIDENCE + 1))
    return limits


def all_spans(base: Column, tokens: Column, limits: list[int]) -> Column:
    """Known secrets and reported tokens, by start."""
    limit = lambda t: F.get(F.array(*map(F.lit, limits)), length_class(t))
    reported = F.filter(tokens, lambda t: t["random"] & (t["evidence"] >= limit(t)))
    return F.sort_array(F.concat(base, F.transform(reported, lambda t: F.struct(
        t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end")))))


def written(spans: Column) -> Column:
    """Spans as text, kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), s["kind"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, their digest, and all spans.

    Null and empty texts have none. Each row is judged by itself, so repeated
    rows give equal results.
    """
    documents = read(spark, folder, "documents").select("doc_id", "text")
    found = stage(with_spans(documents, "base", "tokens").drop("text"), "secret-spans")
    spans = all_spans(F.col("base"), F.col("tokens"), evidence_limits(found))
    number = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", number(0).alias("n_assign"), number(1).alias("n_access"),
                        number(2).alias("n_hex"), F.sha2(written(F.col("base")), 256).alias("base_sha256"),
                        written(spans).alias("spans"))


def redact(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every secret in ``text`` replaced by ``mark``; ``n_chars`` follows."""
    base, tokens = free_name(documents, "base"), free_name(documents, "tokens")
    found = stage(with_spans(documents, base, tokens), "secret-spans")
    found = found.withColumn(base, all_spans(F.col(base), F.col(tokens), evidence_limits(found, tokens)))
    text = F.col("text")

    def step(done: Column, span: Column) -> Column:
        # A span that starts inside the last one only extends what is left out.
        kept = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(F.concat(kept, F.lit(mark)))))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), parts.otherwise(done["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate(base, start, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))
    changed = found.withColumn("text", F.when(F.size(base) > 0, clean).otherwise(text))
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.when(
            F.size(base) > 0, F.length("text").cast(dict(documents.dtypes)["n_chars"])).otherwise(F.col("n_chars")))
    return changed.select(*documents.columns)
