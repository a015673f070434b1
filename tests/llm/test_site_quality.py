"""Site and section posteriors against a plain loop over the documents."""

from __future__ import annotations

import math
import random

import pytest

from orderlake.llm import site_quality


def _strength(groups: list[tuple[float, int]]) -> float:
    """How many documents a prior counts as, from the groups' (good, n)."""
    groups = [(good, n) for good, n in groups if n > 1]
    mean = sum(g for g, _ in groups) / sum(n for _, n in groups)
    rates = [g / n for g, n in groups]
    spread = sum((r - sum(rates) / len(rates)) ** 2 for r in rates) / len(rates)
    within = mean * (1 - mean)
    between = spread - within * sum(1 / n for _, n in groups) / len(groups)
    return 1000.0 if between <= within / 1000 else min(1000.0, max(1.0, within / between))


def test_posteriors_equal_a_plain_loop(spark):
    pick = random.Random(5)
    rows = []
    for i in range(120):  # made-up sites: the higher the number, the more shouting
        site = pick.randrange(6)
        shouts = pick.random() < site / 6
        text = " ".join(pick.choice(["BUY!!!", "###", "now"] if shouts else ["river", "stone", "of", "The"]) for _ in range(30))
        rows.append((i, text, pick.choice(["en", "de", None]), f"s{site}" if site else None, int(not shouts)))
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, quality int")
    labels = documents.where("doc_id % 2 = 0").select("doc_id", "quality")
    found = {r["doc_id"]: r for r in site_quality.score_quality(documents.drop("quality"), labels).collect()}
    assert len(found) == len(rows)

    p = {i: 1 / (1 + math.exp(-found[i]["evidence"])) for i in found}
    place = {i: (source, lang) for i, _, lang, source, _ in rows}
    sites: dict = {}
    sections: dict = {}
    for i, (source, lang) in place.items():
        for groups, key in ((sites, source), (sections, (source, lang))):
            good, n = groups.get(key, (0.0, 0))
            groups[key] = good + p[i], n + 1
    prior = sum(p.values()) / len(p)
    of_site, of_section = _strength(list(sites.values())), _strength(list(sections.values()))
    for i, (source, lang) in place.items():
        good, n = sites[source]
        site = (good - p[i] + of_site * prior) / (n - 1 + of_site)
        good, n = sections[source, lang]
        section = (good - p[i] + of_section * site) / (n - 1 + of_section)
        safe = min(max(section, 1e-3), 1 - 1e-3)
        odds = found[i]["evidence"] + math.log(safe / (1 - safe)) - math.log(prior / (1 - prior))
        quality = 1 / (1 + math.exp(-odds))
        assert found[i]["site_quality"] == pytest.approx(site, abs=1e-6)
        assert found[i]["section_quality"] == pytest.approx(section, abs=1e-6)
        assert found[i]["quality"] == pytest.approx(quality, abs=1e-6)
        assert found[i]["kept"] == (found[i]["quality"] >= 0.5)
