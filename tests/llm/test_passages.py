"""Passages that repeat across documents, against a comparison of all word runs."""

import random

import numpy as np

from orderlake.llm.passages import LEAST_WORDS, chunk_ends, drop_repeated_passages

SCHEMA = "doc_id long, text string"


def _prose(seed, n, words=4000):
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(words)}" for _ in range(n))


def _chinese(seed, n):
    pick = random.Random(seed)
    return "".join(chr(0x4E00 + pick.randrange(3000)) for _ in range(n))


def _cut(spark, rows, schema=SCHEMA):
    return {r["doc_id"]: r for r in drop_repeated_passages(spark.createDataFrame(rows, schema)).collect()}


def test_chunks_keep_the_text_and_follow_it():
    for text in ("", " ", "a", "a b", "x" * 5000, _prose(1, 500), _chinese(1, 500), "ha " * 400, "é" * 99):
        ends = [0, *chunk_ends(text.encode()).tolist()]
        assert "".join(text.encode()[a:b].decode() for a, b in zip(ends, ends[1:])) == text
    shared = _prose(2, 300)
    plain, moved = (set(chunk_ends(t.encode()) - len(t)) for t in (shared, f"{_prose(3, 7)} {shared}"))
    assert len(plain ^ {e for e in moved if e > -len(shared)}) <= 3


def test_shared_passages_by_brute_force(spark):
    pick, parts = random.Random(5), [_prose(100 + i, 55) for i in range(6)]
    texts = []
    for i in range(60):
        middle = pick.choice(parts) if i % 2 else _prose(1000 + i, 30)
        texts.append(f"{_prose(2000 + i, pick.randrange(5, 60))} {middle} {_prose(3000 + i, pick.randrange(5, 60))}")
    found, seen = _cut(spark, list(enumerate(texts))), set()
    for i, text in enumerate(texts):
        words = text.split()
        runs = [tuple(words[k : k + 12]) for k in range(len(words) - 11)]
        copied = np.zeros(len(words), bool)
        for k, run in enumerate(runs):
            if run in seen:
                copied[k : k + 12] = True
        seen.update(runs)
        row = found[i]
        cut = "".join(text[s["start"] : s["start"] + s["length"]] for s in row["cut_passages"]).split()
        assert set(cut) <= {w for w, c in zip(words, copied) if c}
        assert len(cut) >= copied.sum() * 0.5 and len(row["text"].split()) == len(words) - len(cut)


def test_phrases_of_different_documents_are_no_passage(spark):
    phrases = [_prose(i, 9) for i in range(40)]
    rows = [(i, f"{_prose(50 + i, 20)} {p} {_prose(90 + i, 20)}") for i, p in enumerate(phrases)]
    rows.append((99, " ".join(phrases)))
    assert all(r["text"] == dict(rows)[i] for i, r in _cut(spark, rows).items())


def test_copies_without_spaces(spark):
    text = _chinese(7, 880)
    rows = [(1, text), (2, text), (3, _chinese(8, 300) + text + _chinese(9, 300)), (4, _chinese(10, 880)), (5, "x" * 880), (6, "x" * 880)]
    found = _cut(spark, rows)
    assert [found[i]["text"] for i in (1, 2, 4, 5, 6)] == [text, "", rows[3][1], "x" * 880, ""]
    assert 600 <= len(found[3]["text"]) < 760


def test_repeats_inside_a_text_leave_the_first(spark):
    part = _prose(11, 60)
    found = _cut(spark, [(1, f"{part}\n{part}"), (2, "ha " * 200), (3, part)])
    assert found[1]["text"].startswith(part) and len(found[1]["text"].split()) < 80
    assert 0 < len(found[2]["text"].split()) < LEAST_WORDS and len(found[3]["text"].split()) < 10


def test_odd_rows(spark):
    a, b = _prose(12, 80), _prose(13, 80)
    schema = SCHEMA + ", place int, start int, digest string, cut_passages int"
    rows = [(1, a), (1, a), (2, b), (2, f"{_prose(14, 80)}"), (3, None), (4, ""), (None, a), (5, b)]
    found = drop_repeated_passages(spark.createDataFrame([(*r, 1, 2, "x", 3) for r in rows], schema)).collect()
    got = sorted((r["doc_id"] or 0, r["text"] or "") for r in found)
    assert got == sorted([(1, a), (1, a), (2, b), (2, _prose(14, 80)), (3, ""), (4, ""), (0, a), (5, "")])
    assert {(r["place"], r["start"], r["digest"]) for r in found} == {(1, 2, "x")}
    assert _cut(spark, []) == {}
