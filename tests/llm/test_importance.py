"""Importance weights and the drawn documents against a plain reading of every text."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from orderlake.llm.importance import draw_documents

BUCKETS = 50


def _features(text: str | None, size: int) -> list[int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [
        crc32(" ".join(words[i : i + n]).encode()) % BUCKETS
        for n in range(1, size + 1)
        for i in range(len(words) - n + 1)
    ]


@pytest.mark.parametrize("size", [1, 2, 3])
def test_drawn_documents_by_brute_force(spark, size):
    pick = random.Random(size)
    words = "the of River stone É漢 light-paper is glass 12 it's wind".split()
    line = "All rights reserved, in every part."
    texts = [None, "", "\n\n", "!?", "a", "É\nÉ", "x\ny\nz", "w " * 3000, line, line]
    for _ in range(120):
        texts.append("".join(pick.choice(words) + pick.choice("  \n\t.") for _ in range(pick.randrange(40))) + f"\n{line}" * pick.randrange(3))
    texts += texts[20:30]
    target = ["The river of glass\nis light", None, "stone stone"]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id long, text string, line string, score int")
    found = draw_documents(docs, spark.createDataFrame([(t,) for t in target], "text string"), size, BUCKETS, 30, 4, 7)

    corpus, wanted = (Counter(f for t in part for f in _features(t, size)) for part in (texts, target))
    s_all, t_all = corpus.total() + BUCKETS, wanted.total() + BUCKETS
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in range(BUCKETS)]
    want = {}
    for i, text in enumerate(texts):
        own = _features(text, size)
        weight = sum(gain[f] for f in own) // len(own) if own else 0
        part = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        want[i] = [len(_features(text, 1)), len(own), weight, weight + math.floor(-1000 * math.log(-math.log(part))), None]
    fit = sorted((i for i in want if want[i][0] >= 4), key=lambda i: (-want[i][3], i))
    for rank, i in enumerate(fit[: len(fit) * 30 // 100]):
        want[i][4] = rank + 1
    assert {r[0]: list(r)[1:] for r in found.collect()} == want


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = "one two three four"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id long, text string")
    none = docs.where("false")
    found = draw_documents(docs, none, 1, BUCKETS, 100, 1).collect()
    assert sorted(r["rank"] for r in found if r["n_words"]) == [1, 2, 3] and len(found) == 4
    assert draw_documents(none, docs, 2).collect() == []
