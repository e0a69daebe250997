"""Filter URLs by host and path rules, and by the labelled purity of path templates.

Where no rule decides, the URL's template does. Every host has a tree of path
segments, as deep as its paths. Under a node, values that make up a real share
of its URLs stay as branches, and so do rare words, unless the node has many
different ones. The others, such as identifiers, become one wildcard. Branches of
one node whose labelled shares don't differ significantly are merged, so that
they are judged on more labels. A template whose smoothed share of allowed
URLs is low is blocked.

Everything runs as DataFrame expressions. Nodes are known by a 64-bit hash of
their host and template. Segments are counted by node and value, map-side
first; one URL's segments are the most that a single group ever gathers.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import free_name, read, stage

# Host (with its subdomains), start of the path, verdict. The longest rule that fits wins.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

LEAST_URLS = 5             # of a branch that stays whatever its value looks like
LEAST_SHARE = 0.01         # of its node's URLs
IDENTIFIER = r"^[0-9]|[0-9].*[0-9]|^.{40}"
MOST_RARE = 50             # different rare words under a node that aren't variable yet
LEAST_LABELS = 3           # of a branch compared only with siblings that lean its way
MOST_DIFFERENCE = 1.96     # standard errors between labelled shares that are merged
PRIOR_ALLOWED, PRIOR_WEIGHT = 0.9, 4.0
LEAST_PURITY = 0.5


def host(url: Column) -> Column:
    """Text between the first ``://`` and the path, A-Z lower-cased; empty without."""
    found = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """Text between the host and the first ``?`` or ``#``; empty without a host."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def ruled(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; both null where none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for domain, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        name, verdict = F.when(fits, domain + start).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def with_templates(urls: DataFrame, rules=RULES) -> DataFrame:
    """``urls`` (host, path, ...) with the path's ``template`` in its host's tree.

    Segments that a rule names are never part of a wildcard. All levels are
    decided at once, from templates that only leave out identifiers, and again
    from the result until nothing changes. A level is right once those above it
    are, so this gives the tree built level by level, but levels with one
    branch cost no pass of their own: hundreds of them take one or two.
    """
    named = sorted({part for _, start, _ in rules for part in start.split("/") if part})
    word = lambda part: part.isin(named) | ~part.rlike(IDENTIFIER)
    key, urls = free_name(urls, "url_key"), urls.drop("template")
    keyed = stage(urls.withColumn(key, F.monotonically_increasing_id()), "url-rows")
    parts = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = keyed.select(F.col(key).alias("key"), "host", parts.alias("parts")).where(F.size("parts") > 0)
    rows = rows.withColumn("kept", F.transform("parts", lambda s: F.when(word(s), s).otherwise("*")))
    while True:
        rows = stage(generalised(rows, named, word), "url-templates")
        if rows.where("changed").isEmpty():
            break
    found = rows.select(F.col("key").alias(key), F.concat(F.lit("/"), F.array_join("kept", "/")).alias("template"))
    return keyed.join(found, key, "left").drop(key).withColumn("template", F.coalesce("template", F.lit("")))


def generalised(rows: DataFrame, named: list[str], word: Callable[[Column], Column]) -> DataFrame:
    """``rows`` (key, host, parts, kept) with ``kept`` decided anew below the nodes it names, and ``changed``."""
    segments = rows.select("key", "host", "kept", F.posexplode("parts").alias("level", "part")).select(
        "key", "host", "level", "part", F.get("kept", F.col("level")).alias("before"),
        F.xxhash64("host", "level", F.slice("kept", F.lit(1), F.col("level"))).alias("node"))
    branches = segments.groupBy("node", "part").agg(F.count("*").alias("number"))
    rare = (F.col("number") < LEAST_URLS) & word(F.col("part")) & ~F.col("part").isin(named)
    values, number = F.count_if(rare), F.coalesce(F.sum(F.when(rare, F.col("number"))), F.lit(0))
    nodes = branches.groupBy("node").agg(
        F.sum("number").alias("total"),
        ((values >= LEAST_URLS) & ((values > number / 2) | (values > MOST_RARE))).alias("variable"))
    nodes = stage(nodes.where(F.col("total") >= LEAST_URLS), "url-nodes")
    common = branches.where(F.col("number") >= LEAST_URLS).join(nodes, "node")
    common = common.where(word(F.col("part")) | (F.col("number") >= LEAST_SHARE * F.col("total")))
    decided = (segments.join(nodes.where("variable").select("node", "variable"), "node", "left")
               .join(common.select("node", "part", F.lit(True).alias("common")), ["node", "part"], "left"))
    part = F.col("part")
    stays = F.col("common").isNotNull() | part.isin(named) | (word(part) & F.col("variable").isNull())
    decided = decided.withColumn("after", F.when(stays, part).otherwise("*"))
    path = F.array_sort(F.collect_list(F.struct("level", "part", "after")))
    return (decided.groupBy("key").agg(F.first("host").alias("host"), path.alias("path"),
                                       F.max(F.col("before") != F.col("after")).alias("changed"))
            .select("key", "host", F.col("path.part").alias("parts"), F.col("path.after").alias("kept"), "changed"))


def template_verdicts(labelled: DataFrame) -> DataFrame:
    """Verdict and purity of every template of ``labelled`` (host, template, label).

    ``label`` is allow, block or null. Branches of one node are compared by
    what lies at the same place below them: templates that differ in a single
    segment. They are compared with all their siblings together, and those with
    several labels first with the siblings whose labels mostly say the same:
    one wrong label each must not add up to a verdict. A template that could be
    merged at several levels is merged where that gives it the most labels.
    Templates without labels can't be shown to be like others; they aren't
    merged and keep the prior share.
    """
    counts = stage(labelled.groupBy("host", "template").agg(
        F.count("label").alias("n"), F.count(F.when(F.col("label") == "allow", 1)).alias("allowed")), "url-counts")
    rows = counts.where("n > 0 and template != ''").withColumn("parts", F.split(F.expr("substring(template, 2)"), "/"))
    rows = rows.select("host", "template", "n", "allowed", "parts", F.posexplode("parts").alias("level", "part"))
    around = (F.slice("parts", F.lit(1), F.col("level")), F.slice("parts", F.col("level") + 2, F.size("parts")))
    leaning = F.when(F.col("allowed") * 2 >= F.col("n"), "allow").otherwise("block")
    groups = F.when(F.col("n") >= LEAST_LABELS, F.array(F.lit("all"), leaning)).otherwise(F.array(F.lit("all")))
    rows = rows.select("host", "template", "n", "allowed", F.explode(groups).alias("group"),
                       F.xxhash64("host", "level", F.size("parts"), *around).alias("node"))
    rows = stage(rows.withColumn("siblings", F.struct("node", "group")), "url-siblings")
    totals = rows.groupBy("siblings").agg(F.sum("n").alias("all_n"), F.sum("allowed").alias("all_allowed"))
    others = F.col("all_n") - F.col("n")
    pooled = F.col("all_allowed") / F.col("all_n")
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n") + 1 / others))
    difference = F.abs(F.col("allowed") / F.col("n") - (F.col("all_allowed") - F.col("allowed")) / others)
    alike = rows.join(totals.where("all_n > 0"), "siblings").where(others > 0).where(difference <= MOST_DIFFERENCE * error)
    alike = stage(alike.select("siblings", "host", "template", "n", "allowed"), "url-alike")
    merged = alike.groupBy("siblings").agg(F.sum("n").alias("merged_n"), F.sum("allowed").alias("merged_allowed"))
    best = alike.join(merged, "siblings").groupBy("host", "template").agg(
        F.max(F.struct(F.col("siblings.group") != "all", "merged_n", "merged_allowed")).alias("best"))
    take = lambda c: F.coalesce(F.col(f"best.merged_{c}"), F.col(c))
    purity = (take("allowed") + PRIOR_ALLOWED * PRIOR_WEIGHT) / (take("n") + PRIOR_WEIGHT)
    return counts.join(best, ["host", "template"], "left").select(
        "host", "template", purity.alias("purity"),
        F.when(purity < LEAST_PURITY, "block").otherwise("allow").alias("template_verdict"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path, rule and verdict.

    The rules' verdicts serve as labels for the templates. A null URL, or one
    without ``://``, has an empty host and path, fits no rule and shares one
    template. Repeated rows are judged alike.
    """
    pages = read(spark, folder, "pages").select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rule, label = ruled(F.col("host"), F.col("path"))
    rows = with_templates(pages.withColumns({"rule": rule, "label": label}))
    verdicts = stage(template_verdicts(rows), "url-verdicts")
    return rows.join(verdicts, ["host", "template"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("label", "template_verdict").alias("verdict"),
        "template", "purity")
