"""Spot signatures against a plain reading of the same definition."""

from __future__ import annotations

import random
import re
from collections import Counter

from orderlake.llm import fingerprints

COMMON = ("the", "of", "and", "to", "in")


def _text(seed: int, n: int) -> str:
    """Made-up prose in which every second or third word is a common one."""
    pick = random.Random(seed)
    words = []
    while len(words) < n:
        words += [pick.choice(COMMON), *(f"Harbour{pick.randrange(300)}" for _ in range(pick.randint(1, 3)))]
    return ", ".join(words[:n])


def _chains(text: str, anchors: list[str]) -> set[str]:
    """Each anchor, or the start, with up to two content words after it. One at the end stands alone."""
    found, words = set(), text.lower().replace(",", " ").split()
    for i in range(-1, len(words)):
        if i < 0 or words[i] in anchors:
            chain = []
            for word in words[i + 1 : i + 1 + fingerprints.CHAIN]:
                if word in anchors:
                    break
                chain.append(word)
            # The chain at the start has no anchor, so it takes one content word more.
            if i < 0:
                rest = words[: fingerprints.CHAIN + 1]
                chain = rest[: next((k for k, w in enumerate(rest) if w in anchors), len(rest))]
                if len(chain) > 1:
                    found.add(" ".join(chain))
            elif chain or i == len(words) - 1:
                found.add(" ".join([words[i], *chain]))
    return found


def test_anchors_are_the_commonest_short_words(spark):
    texts = [_text(seed, 200) for seed in range(20)] + [None, "", "...", "Thelongestword " * 900]
    documents = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int")
    counts = Counter(w for t in texts if t for w in t.lower().replace(",", "").replace("...", "").split())
    want, left = [], sum(counts.values()) / 3
    for n, word in sorted((-n, w) for w, n in counts.items() if w in COMMON):
        left += n
        if left >= 0:
            want.append(word)
    assert fingerprints.common_words(documents) == want and want
    assert fingerprints.common_words(documents.where("false")) == []


def test_signatures_equal_a_plain_loop(spark):
    texts = [_text(seed, 150) for seed in range(12)]
    texts += [a[: len(a) // 2] + b[len(b) // 2 :] for a, b in zip(texts, texts[1:])]
    pairs = [(i, a, b) for i, (a, b) in enumerate(zip(texts, texts[12:] + texts[:12]))]
    documents = spark.createDataFrame(pairs, "doc_id int, a string, b string")
    marked = fingerprints.fingerprint_documents(documents, list(COMMON), x="a", y="b")
    for row in marked.withColumn("near", fingerprints.likeness(marked["x"], marked["y"])).collect():
        a, b = _chains(row["a"], COMMON), _chains(row["b"], COMMON)
        assert len(row["x"]) == len(a) and len(row["y"]) == len(b)
        jaccard = len(a & b) / len(a | b)
        assert abs(row["near"] - (jaccard if jaccard >= 0.05 else 0)) < 1e-9


def test_texts_without_any_anchor_are_still_told_apart(spark):
    rows = [("river stone glass paper candle", "river stone glass paper winter"), (None, ""), ("漢字 漢字", "漢字 漢字")]
    marked = fingerprints.fingerprint_documents(spark.createDataFrame(rows, "a string, b string"), [], x="a", y="b")
    assert [r["x"] == r["y"] for r in marked.collect()] == [False, True, True]


def test_pattern_matches_the_anchors_alone():
    words = ["the", "then", "to", "t", "of", "für", "a", "an", "and"]
    pattern = re.compile(fingerprints.anchor_pattern(words))
    assert all(pattern.fullmatch(w) for w in words)
    assert not any(pattern.fullmatch(w) for w in ("", "th", "o", "ands", "f", "tof"))
    assert not re.search(fingerprints.anchor_pattern([]), "the end")
