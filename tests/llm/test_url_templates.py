"""URL templates against a tree built level by level in plain Python, and held-out labels."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from fleetlens.llm import urls

NAMED = {"en", "es", "fr"}


def is_word(part):
    return part in NAMED or not re.search(urls.IDENTIFIER, part)


def tree(pages):
    """Template of every (host, path), one level after the other."""
    parts = [[p for p in path.split("/") if p] for _, path in pages]
    templates = [""] * len(pages)
    for level in range(max(map(len, parts))):
        nodes = defaultdict(list)
        for i, (host, _) in enumerate(pages):
            if len(parts[i]) > level:
                nodes[host, templates[i]].append(i)
        for members in nodes.values():
            number = Counter(parts[i][level] for i in members)
            rare = {p: n for p, n in number.items() if n < urls.LEAST_URLS and is_word(p) and p not in NAMED}
            variable = len(rare) >= urls.LEAST_URLS and (len(rare) > sum(rare.values()) / 2 or len(rare) > urls.MOST_RARE)
            for i in members:
                part = parts[i][level]
                common = number[part] >= urls.LEAST_URLS and (
                    is_word(part) or number[part] >= urls.LEAST_SHARE * len(members))
                templates[i] += "/" + (part if common or part in NAMED or is_word(part) and not variable else "*")
    return templates


def made_up_word(draw):
    return "".join(draw.choices("abcdefgh", k=6))


@pytest.mark.parametrize("seed", [1, 2])
def test_templates_equal_a_tree_built_level_by_level(spark, seed):
    draw = random.Random(seed)
    kinds = [lambda: draw.choice(["news", "shop", "en", "es"]), lambda: str(draw.randrange(10_000)),
             lambda: made_up_word(draw), lambda: draw.choice(["2023", "2024"])]
    forms = [[draw.choice(kinds) for _ in range(draw.randrange(7))] for _ in range(6)]
    pages = [(draw.choice(["a.com", "b.com", ""]), "".join("/" + kind() for kind in draw.choice(forms))) for _ in range(600)]
    pages += [("a.com", "//x//"), ("a.com", "/"), pages[0], pages[0]]
    rows = [(i, *page) for i, page in enumerate(pages)]
    found = urls.with_templates(spark.createDataFrame(rows, "row long, host string, path string").repartition(3))
    assert {r.row: r.template for r in found.collect()} == dict(enumerate(tree(pages)))


def test_templates_tell_held_out_bad_pages_from_good_ones(spark):
    """A tenth of the pages is labelled, a twentieth of the labels wrongly; sections differ by host."""
    draw, rows, truth = random.Random(3), [], {}
    for i in range(6_000):
        host, section = f"h{draw.randrange(5)}.com", draw.choice(["casino", "pills", "news", "help"])
        bad = section in ("casino", "pills")
        path = f"/{section}/{made_up_word(draw)}/{draw.randrange(10_000)}"
        truth[i] = "block" if bad else "allow"
        label = truth[i] if draw.random() > 0.05 else {"block": "allow", "allow": "block"}[truth[i]]
        rows.append((i, host, path, label if i % 10 == 0 else None))
    found = urls.with_templates(spark.createDataFrame(rows, "row long, host string, path string, label string"))
    verdicts = urls.template_verdicts(found)
    got = found.join(verdicts, ["host", "template"]).where("label is null").collect()
    assert len(got) == 5_400 and all(r.template_verdict == truth[r.row] for r in got)


def test_like_branches_of_a_node_share_their_labels(spark):
    """Three blocked labels are too few alone, but not together; single wrong labels don't add up."""
    labels = {"a": ["block"] * 3, "b": ["block"] * 3, "c": ["block"] * 3, "good": ["allow"] * 30}
    labels |= {f"rare{i}": ["block"] for i in range(6)} | {f"fine{i}": ["allow"] for i in range(200)}
    rows = [("h", f"/{part}/list", label) for part, all_labels in labels.items() for label in all_labels]
    rows += [("other", "/a/list", "block")] * 3
    verdicts = urls.template_verdicts(spark.createDataFrame(rows, "host string, template string, label string"))
    got = {(r.host, r.template.split("/")[1]): (r.template_verdict, round(r.purity, 6)) for r in verdicts.collect()}
    assert {got["h", part] for part in "abc"} == {("block", round(3.6 / 13, 6))}
    assert got["other", "a"] == ("allow", round(3.6 / 7, 6))
    assert {verdict for (_, part), (verdict, _) in got.items() if len(part) > 1} == {"allow"}


def test_no_pages_give_no_rows(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert urls.judged_urls(spark, str(tmp_path)).collect() == []
