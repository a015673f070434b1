"""The text operators on small made-up tables, against brute force, exact round
trips and the tokenizer libraries."""

from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlake.llm import byte_bpe, jobs, language_id, measures, packing, page_text, passages, rule_ledger
from orderlake.llm import site_quality, token_store, word_tokens
from orderlake.llm.components import connected_components
from orderlake.llm.fingerprints import likeness, spot_signatures

WORDS = "the of river stone and light paper is glass wind to harbour candle in winter".split()
ODD = [None, "", " ", "\n\n", "a", "É", "漢字 漢字", "The end.", "The end.", "x  y\t z ", "it's 10% <b>", "Σας ΣΑΣ", "\x1f ", "w " * 5000]


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, with a column whose name clashes with results."""
    return spark.createDataFrame([(i, t, "en", "s", "x") for i, t in enumerate(ODD)], "doc_id long, text string, lang string, source string, ids string")


def test_word_encoding_equals_the_library(spark, odd):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(_vocabulary("word_bpe_49k.json"))
    library.encode_special_tokens = True
    found = word_tokens.encode_documents(odd, _vocabulary("word_bpe_49k.json"), 7).collect()
    for row in found:
        want = [*library.encode(ODD[row["doc_id"]] or "", add_special_tokens=False).ids, 7]
        assert np.frombuffer(row["ids"], "<u4").tolist() == want


@pytest.mark.parametrize("bits", [False, True])
def test_token_store_gives_back_all_ids(spark, odd, tmp_path, bits):
    path = str(tmp_path / "store")
    token_store.write_token_store(odd, path, _vocabulary("word_bpe_49k.json"), 2, block_ids=64, bits=bits)
    want = {r["doc_id"]: r["ids"] for r in word_tokens.encode_documents(odd, _vocabulary("word_bpe_49k.json"), 2).collect()}
    at = 0
    for row in token_store.read_token_store(spark, path).orderBy("doc_id").collect():
        assert (row["start"], bytes(row["ids"])) == (at, bytes(want[row["doc_id"]]))
        at += row["n_tokens"]


def test_packing_places_every_id_once(spark, odd):
    tokens = word_tokens.encode_documents(odd, _vocabulary("word_bpe_49k.json"), 1).unionAll(
        spark.createDataFrame([(99, None), (98, bytearray())], "doc_id long, ids binary")
    )
    pieces = packing.pack_documents(tokens, window=16).collect()
    lanes: dict[int, list] = {}
    for p in pieces:
        lanes.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for lane in lanes.values():
        ends = np.cumsum([0, *[n for _, n in sorted(lane)]])
        assert [o for o, _ in sorted(lane)] == ends[:-1].tolist() and ends[-1] <= 16
    want = {r["doc_id"]: bytes(r["ids"] or b"") for r in tokens.collect()}
    for doc, ids in want.items():
        own = sorted((p["start"], bytes(p["ids"])) for p in pieces if p["doc_id"] == doc)
        assert b"".join(x for _, x in own) == ids


def test_best_fit_takes_the_tightest_window():
    windows = packing.OpenWindows(10)
    assert [windows.place(n) for n in (7, 6, 3, 4, 1, 10)] == [(0, 0), (1, 0), (0, 7), (1, 6), (2, 0), (3, 0)]


def test_byte_encoding_equals_the_library_and_decodes(spark, odd):
    import tiktoken

    path = _vocabulary("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.decode_bytes(byte_bpe.encode_bytes(odd, path), path).collect():
        text = ODD[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()
    both = byte_bpe.encode_bytes(odd, path, decode=True)
    assert [bytes(r["decoded"]) for r in both.orderBy("doc_id").collect()] == [(t or "").encode() for t in ODD]


def test_languages_of_unseen_texts(spark):
    taught = {"en": "the wind and the harbour of winter", "de": "der wind und die stube im winter", "fr": "le vent et la rive en hiver"}
    rows = [(i, t, lang) for i, (lang, t) in enumerate(taught.items())] + [(9, "??", None), (10, None, "en")]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = ["winters of the harbours", "die stuben", "rives et vents", "42 !! ² ½ Ⅷ", "", None]
    found = language_id.predict_languages(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), model)
    assert [r["lang_pred"] for r in found.orderBy("doc_id").collect()] == ["en", "de", "fr", "und", "und", "und"]


def test_a_rare_language_keeps_its_words(spark):
    rows = [(i, f"harbour{i % 26 * 'a'} of the wind", "en") for i in range(200)] + [(999, "der wind und die stube", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs, words=10)
    assert model.languages == ["de", "en"] and {"der", "die", "the", "of"} <= set(model.words)


def test_texts_in_an_unlearned_language_go(spark):
    taught = {
        "en": "the wind and harbour of winter is cold when boats come home with fish for all people in town",
        "es": "el viento de la noche lleva los barcos al puerto donde gente canta y baila con sus hijos en casa",
    }
    pick, rows = random.Random(4), []
    for lang, words in taught.items():
        rows += [(len(rows) + i, " ".join(pick.choices(words.split(), k=40)), lang) for i in range(60)]
    rows += [(900, rows[70][1], None), (901, "il vento della sera porta le barche verso il porto e tutti cantano insieme fino al mattino " * 3, None)]
    rows += [(902, "ветер несёт лодки домой когда наступает холодная зима и люди поют песни у моря " * 3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    docs = docs.unionAll(spark.createDataFrame([(None, rows[3][1], "en")], docs.schema))
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.schema == docs.schema and {r["doc_id"] for r in kept.collect()} == {*range(120), 900, None}


def test_repeated_windows_by_brute_force():
    for seed in range(60):
        ids = np.random.RandomState(seed).randint(0, 2, 60)
        seen = Counter(tuple(ids[i : i + 8]) for i in range(53))
        want = {k for i in range(53) if seen[tuple(ids[i : i + 8])] > 1 for k in range(i, i + 8)}
        assert measures.repeated_words(ids) == len(want)


def test_policies_and_ablation_read_the_bits(spark):
    texts = [_prose(1, 60), "short", "LOUD " * 3, "### " * 30, None]
    ledger = rule_ledger.rule_ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).cache()
    kept = ledger.where(rule_ledger.passes(rule_ledger.PROSE)).select("doc_id").collect()
    assert [r[0] for r in kept] == [0]
    cost = {r["rule"]: (r["failing"], r["only_this"]) for r in rule_ledger.rule_ablation(ledger, rule_ledger.BASE).collect()}
    assert cost == {"few_words": (3, 3), "repeated_passages": (1, 1)}


def test_sparse_sites_shrink_towards_the_corpus(spark):
    good, bad = _prose(3, 80), "### BUY!!! " * 30
    rows = [(i, good if i % 2 else bad, "en", "mixed") for i in range(40)] + [(90, good, None, None), (91, None, "en", "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    found = {r["doc_id"]: r for r in site_quality.score_quality(docs, labels).collect()}
    assert len(found) == 42 and all(found[i]["kept"] == bool(i % 2) for i in range(40)) and found[90]["kept"]


def test_main_text_without_the_page_around_it(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav><div class='ad'>Buy</div>{}"
        "<div class='comments'><p>First!</p></div><footer>&copy; me</footer><script>var t='</p>'</script></body></html>"
    )
    story = "<article><h1>A &amp; B</h1><p>One\n two<br>three<p><b>Four</b><form>Mail</form></article>"
    rows = [(1, "http://a.b/1", page.replace("{}", story)), (2, "http://a.b/2", None), (3, None, "plain <i>text")]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r["page_id"]: r["text"] for r in found.collect()} == {1: "A & B\n\nOne two three\n\nFour", 2: "", 3: "plain text"}


def test_text_of_all_containers_that_vary(spark):
    page = (
        "<body><article class=teaser>Next {0}</article><div class=content><div class=text>Story {0} is long and has most words.</div>"
        "<table><tr><td>Rate {0}</td></tr></table><div class=more>End {0}</div></div></body>"
    )
    rows = [(i, f"http://a.b/{i}", page.format(i)) for i in range(4)]
    found = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    want = "Next {0}\n\nStory {0} is long and has most words.\n\nRate {0}\n\nEnd {0}"
    assert {r["page_id"]: r["text"] for r in found.collect()} == {i: want.format(i) for i in range(4)}


def test_template_texts_go_and_common_values_stay(spark):
    page = "<body><main><div class=hint>Winter sale ends soon.</div><p>Story {0}</p><table>{1}</table><p>Call us.</p></main></body>"
    rows = [(i, f"http://a.b/{i}", page.format(i, "<tr><td>0</td><td>7</td></tr>" * (1 + i % 3))) for i in range(6)]
    copies = [(10 + i, f"http://c.d/{i}", page.format("copied", "")) for i in range(4)]
    found = page_text.extract_text(spark.createDataFrame(rows + copies, "page_id long, url string, html string"))
    texts = {r["page_id"]: r["text"].split("\n\n") for r in found.collect()}
    assert all(texts[i] == [f"Story {i}", *["0", "7"] * (1 + i % 3)] for i in range(6))
    assert all("Story copied" in texts[10 + i] for i in range(4))


def test_shared_passages_stay_once(spark):
    shared = _prose(5, 80)
    texts = [_prose(6, 60), f"{_prose(7, 60)} {shared} {_prose(8, 60)}", f"{_prose(9, 45)}\n{shared} {_prose(10, 30)}", shared, None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in passages.drop_repeated_passages(docs).collect()}
    assert [found[i]["text"] for i in (0, 1, 4, 5)] == [texts[i] for i in (0, 1, 4, 5)]
    assert len(found[3]["text"]) < len(shared) / 4 and len(found[2]["text"]) < len(texts[2]) - len(shared) / 2


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90), (95, 95)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 91: 90, 95: 95}


def test_fingerprints_tell_edits_from_other_texts(spark):
    text = "the stone river of glass and paper wind to harbour candle in winter light is stone"
    rows = [(text, text, 1.0, 1.0), (text, text.replace("winter", "summer"), 0.3, 0.99), (text, "an owl at dusk saw mice", 0, 0), (None, "", 1, 1)]
    df = spark.createDataFrame([(a, b, float(x), float(y)) for a, b, x, y in rows], "a string, b string, low double, high double")
    found = df.select(likeness(spot_signatures(F.col("a")), spot_signatures(F.col("b"))).alias("l"), "low", "high").collect()
    assert all(r["low"] <= r["l"] <= r["high"] for r in found)


def test_fingerprints_read_texts_without_short_words_to_the_end(spark):
    words = [f"harbour{i}" for i in range(60)]
    edited = words[:40] + [f"candle{i}" for i in range(20)]
    rows = [(" ".join(words), " ".join(edited)), (" ".join([*words[:9], "of", *words[9:]]), " ".join([*edited[:9], "of", *edited[9:]]))]
    rows += [("stone river glass paper", "stone river glass candle"), ("１２３４ 5678 9012 3456 7890", "１２３４ 5678 9012 3456 7891")]
    found = spark.createDataFrame(rows, "a string, b string").select(likeness(spot_signatures(F.col("a")), spot_signatures(F.col("b"))))
    assert all(0.3 <= r[0] <= 0.7 for r in found.collect())


def test_languages_are_learned_from_every_document(spark):
    """A word that one of 20,000 documents has is known, with its true count."""
    docs = spark.range(20_000).selectExpr("id as doc_id", "concat('Common Words, ', if(id % 5000 = 77, 'rare² rare', 'here')) as text", "'en' as lang")
    counts = {r["word"]: r["count"] for r in language_id.count_words(docs).collect()}
    assert counts == {"common": 20_000, "words": 20_000, "here": 19_996, "rare": 8}
    assert set(language_id.fit_languages(docs).words) == set(counts)
    assert set(language_id.fit_languages(docs, words=2).words) == {"common", "words"}


def test_held_out_languages(spark, sf0001):
    found = jobs.languages(spark, sf0001).join(spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, n = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 20 and right >= 0.95
