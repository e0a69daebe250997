"""Quality rules: fixed text rules, then robust multivariate outliers.

Each language and source has its own centre and covariance of transformed
text statistics, estimated by minimum covariance determinant: concentration
steps repeat the estimate over the rows nearest to the last one, so junk
rows don't shape what counts as normal. Rows far from their group's centre
by Mahalanobis distance are rejected.

Everything runs as DataFrame expressions. The text is read once for the
statistics; the steps then read a narrow table of numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import free_name, read, stage

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Spread that each feature has at least, in its own unit. It keeps the
# covariance invertible where most rows of a group have the same value.
LEAST_SPREAD = {"word_length": 0.05, "symbols": 0.05, "repeated_lines": 0.05, "repeated_words": 0.05}
FEATURES = list(LEAST_SPREAD)

CORE_SHARE = 0.75          # rows that a concentration step keeps
STEPS = 3
CHI2_MEDIAN = 3.357        # median of chi-squared with 4 degrees of freedom
MAX_DISTANCE2 = 100.0      # squared distance beyond which a row is an outlier


def text_statistics(text: Column) -> dict[str, Column]:
    """Word arrays first, then the counts built on them, in the order to add them.

    Null and empty texts have no words and zero for every count.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    empty = F.array().cast("array<long>")
    hashes = F.when(F.length(trimmed) == 0, empty).otherwise(
        F.transform(F.split(trimmed, r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w)))
    lines = F.transform(
        F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(SPACES))) > 0),
        lambda x: F.xxhash64(x))
    return {
        "word_hashes": hashes,
        "line_hashes": lines,
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
    }


def with_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    The names must be free in ``df``.
    """
    names = text_statistics(F.col(text))
    df = df.withColumns(names)
    n = F.size("word_hashes")
    df = df.withColumn("windows", F.when(n >= WINDOW, F.transform(
        F.sequence(F.lit(0), n - WINDOW),
        lambda i: F.xxhash64(*[F.get("word_hashes", i + k) for k in range(WINDOW)])))
        .otherwise(F.array().cast("array<long>")))
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    # Sorting in two steps: each array is a column before a lambda looks into it.
    df = df.withColumn("placed", F.when(some, F.sort_array(F.transform(
        "windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    df = df.withColumn("places", F.sort_array(F.transform(F.filter(
        "placed", lambda x, i: x["h"].eqNullSafe(F.get("placed", i - 1)["h"])
        | x["h"].eqNullSafe(F.get("placed", i + 1)["h"])),
        lambda x: x["i"])))
    covered = F.aggregate(
        F.transform("places", lambda p, i: F.least(
            F.lit(WINDOW), F.coalesce(F.get("places", i + 1) - p, F.lit(WINDOW)))),
        F.lit(0), lambda a, b: a + b)
    df = df.withColumns({
        "n_words": n.cast("long"),
        "n_lines": F.size("line_hashes").cast("long"),
        "n_dup_lines": (F.size("line_hashes") - F.size(F.array_distinct("line_hashes"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    })
    return df.drop("word_hashes", "line_hashes", "windows", "placed", "places")


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def features() -> dict[str, Column]:
    """Statistics transformed to comparable spread; twenty words of typical text are
    added to each, so that very short texts aren't outliers by chance alone."""
    words = F.col("n_words") + 20.0
    return {
        "word_length": F.log((F.col("word_chars") + 110.0) / words),
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "repeated_lines": F.col("n_dup_lines") / (F.col("n_lines") + 5.0),
        "repeated_words": F.sqrt(F.col("n_repeat_words") / words),
    }


def mahalanobis2(names: list[str]) -> Column:
    """Squared distance from the centre ``m_<name>`` under the covariance ``c_<i>_<j>``.

    The covariance is factored into a lower triangle; solving that triangle
    row by row gives independent deviations whose squares add up.
    """
    lower: dict[tuple[int, int], Column] = {}
    deviations: list[Column] = []
    add = lambda xs: reduce(lambda a, b: a + b, xs, F.lit(0.0))
    for i, name in enumerate(names):
        for j in range(i):
            lower[i, j] = (F.col(f"c_{j}_{i}") - add(lower[i, k] * lower[j, k] for k in range(j))) / lower[j, j]
        lower[i, i] = F.sqrt(F.col(f"c_{i}_{i}") - add(lower[i, k] * lower[i, k] for k in range(i)))
        deviations.append((F.col(name) - F.col(f"m_{name}")
                           - add(lower[i, k] * deviations[k] for k in range(i))) / lower[i, i])
    return add(d * d for d in deviations)


def joined(df: DataFrame, estimates: DataFrame, groups: list[str]) -> DataFrame:
    """``df`` beside its group's estimate; null groups match each other."""
    on = reduce(lambda a, b: a & b, [df[g].eqNullSafe(estimates[f"g_{g}"]) for g in groups])
    return df.join(estimates, on, "left").drop(*[f"g_{g}" for g in groups])


def estimate(df: DataFrame, groups: list[str]) -> DataFrame:
    """Each group's centre and covariance over the rows of ``df``, aggregated map-side."""
    keys = [F.col(g).alias(f"g_{g}") for g in groups]
    means = [F.avg(f).alias(f"m_{f}") for f in FEATURES]
    spread = [(F.covar_pop(a, b) + (LEAST_SPREAD[a] ** 2 if a == b else 0.0)).alias(f"c_{i}_{j}")
              for i, a in enumerate(FEATURES) for j, b in enumerate(FEATURES) if i <= j]
    return df.groupBy(*keys).agg(*means, *spread)


def robust_estimates(df: DataFrame, groups: list[str]) -> DataFrame:
    """Minimum-covariance-determinant centre and covariance of every group.

    Starts from medians and quartile ranges. Each step then keeps the rows
    within the group's core share by distance and estimates anew. A last
    factor makes the median distance what it is for normal data. One row per
    group; a group of one row is its own centre.
    """
    keys = [F.col(g).alias(f"g_{g}") for g in groups]
    quarters = df.groupBy(*keys).agg(*[
        F.percentile_approx(f, [0.25, 0.5, 0.75], 1000).alias(f"q_{f}") for f in FEATURES])
    columns = [F.col(f"q_{f}")[1].alias(f"m_{f}") for f in FEATURES]
    for i, a in enumerate(FEATURES):
        for j in range(i, len(FEATURES)):
            spread = (F.col(f"q_{a}")[2] - F.col(f"q_{a}")[0]) / 1.349
            columns.append((spread * spread + LEAST_SPREAD[a] ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}"))
    current = stage(quarters.select(*[f"g_{g}" for g in groups], *columns), "outlier-estimate")
    for _ in range(STEPS):
        near = joined(df, current, groups).withColumn("d2", mahalanobis2(FEATURES))
        limits = near.groupBy(*keys).agg(F.percentile_approx("d2", CORE_SHARE, 1000).alias("limit"))
        core = joined(near.select(*groups, *FEATURES, "d2"), limits, groups).where("d2 <= limit")
        current = stage(estimate(core, groups), "outlier-estimate")
    near = joined(df, current, groups).withColumn("d2", mahalanobis2(FEATURES))
    scales = near.groupBy(*[F.col(g).alias(f"s_{g}") for g in groups]).agg(
        F.greatest(F.lit(1.0), F.percentile_approx("d2", 0.5, 1000) / CHI2_MEDIAN).alias("scale"))
    on = reduce(lambda a, b: a & b, [F.col(f"g_{g}").eqNullSafe(F.col(f"s_{g}")) for g in groups])
    scaled = current.join(scales, on).drop(*[f"s_{g}" for g in groups])
    spread = [c for c in current.columns if c.startswith("c_")]
    return stage(scaled.withColumns({c: F.col(c) * F.col("scale") for c in spread}).drop("scale"), "outlier-estimate")


def judged(statistics: DataFrame, estimates: DataFrame, groups: list[str]) -> DataFrame:
    """``statistics`` and its features with ``distance2``, ``base_failed`` and ``kept``."""
    near = joined(statistics, estimates, groups).withColumn("distance2", mahalanobis2(FEATURES))
    # One comparison over both rules, not two: the base rule by itself would be
    # filtered on before the join, and the statistics worked out once more for it.
    worst = F.greatest("distance2", F.when(base_failed(), float("inf")).otherwise(0.0))
    return near.drop(*estimates.columns).withColumns({"base_failed": base_failed(), "kept": worst <= MAX_DISTANCE2})


def measured(documents: DataFrame, keep: list[str]) -> DataFrame:
    """Statistics and features of every document, with the columns ``keep``."""
    narrow = documents.select(*keep, "text")
    return with_statistics(narrow).drop("text").withColumns(features())


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether it is kept.

    Null texts count as empty, and so fail for having too few words. Repeated
    rows are judged alike; rows without a language or source form groups of
    their own. An empty table gives no rows.
    """
    groups = ["lang", "source"]
    statistics = stage(measured(read(spark, folder, "documents"), ["doc_id", *groups]), "text-statistics")
    estimates = robust_estimates(statistics, groups)
    return judged(statistics, estimates, groups).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance2")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns.

    Texts are measured once and stored beside their statistics, so the passes
    for the estimates read numbers only, and no text is shuffled.
    """
    groups = ["lang", "source"]
    row = free_name(documents, "row")
    inner = documents.select(F.struct("*").alias(row), "text", *groups)
    statistics = stage(with_statistics(inner).drop("text").withColumns(features()), "text-statistics")
    scored = judged(statistics, robust_estimates(statistics, groups), groups)
    return scored.where("kept").select(f"{row}.*")
