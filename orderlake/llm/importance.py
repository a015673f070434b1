"""Drawing the documents that look most like a target, by hashed n-gram importance.

An n-gram's gain is the log ratio of its bucket's frequency in the target to that in
all documents; a document weighs the mean gain of its n-grams. Gumbel noise on the
weights makes the highest scores a sample without replacement in proportion to
importance.

Newlines separate words, so a text's n-grams are those of its lines and those that
cross from one line to the next. Lines repeat a great deal (notices, licences, menus).
Distinct lines are therefore counted once and multiplied by their occurrences; only
the n-grams across lines are taken from each text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.word_tokens import slices
from orderlake.session import materialize

#: Bytes of words: digits, small letters and all that is not ASCII.
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


class Words:
    """The words of an array of texts in lower case (A-Z only), end to end."""

    def __init__(self, texts: pa.Array):
        texts = pc.ascii_lower(pc.fill_null(texts, ""))
        at = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
        held = texts.buffers()[2]
        signs = (np.frombuffer(held, np.uint8) if held else np.zeros(0, np.uint8))[at[0] : at[-1]]
        at -= at[0]
        inside = _IN_WORD[signs]
        edges = at[(at > 0) & (at < len(signs))]  # texts stand end to end, words do not cross
        before, after = np.append(False, inside[:-1])[: len(signs)], np.append(inside[1:], False)[: len(signs)]
        before[edges], after[edges - 1] = False, False
        first, last = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after)
        offsets = np.concatenate([[0], np.cumsum(last + 1 - first)]).astype(np.int32)
        letters = pa.py_buffer(np.ascontiguousarray(signs[inside]))
        coded = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), letters]).dictionary_encode()
        self.starts = np.searchsorted(first, at)  # of each text, in words
        self.which = coded.indices.to_numpy().astype(np.int64)
        self._distinct = coded.dictionary.to_pylist()
        self._lines = np.searchsorted(np.flatnonzero(signs == 0x0A), first)

    def grams(self, size: int, across: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(text, CRC-32) of every run of 1 to ``size`` words of a text, joined by one
        space; with ``across`` only of those that stand on more than one line."""
        text = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        codes, sums = self.which, np.array([crc32(w) for w in self._distinct], np.int64)
        found = [] if across else [(text, sums[codes])]
        for n in range(2, size + 1):
            ahead = self.which[n - 1 :]
            pairs, codes = np.unique(codes[: len(ahead)] * len(self._distinct) + ahead, return_inverse=True)
            before, word = np.divmod(pairs, max(1, len(self._distinct)))
            sums = np.array([crc32(b" " + self._distinct[w], s) for s, w in zip(sums[before].tolist(), word.tolist(), strict=True)], np.int64)
            fits = text[: len(ahead)] == text[n - 1 :]
            if across:
                fits &= self._lines[: len(ahead)] != self._lines[n - 1 :]
            found.append((text[: len(ahead)][fits], sums[codes[fits]]))
        return np.concatenate([f[0] for f in found] or [text[:0]]), np.concatenate([f[1] for f in found] or [text[:0]])


def count_features(texts: DataFrame, size: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many n-grams of all ``texts`` fall in each bucket."""

    def counted(batches: Iterator[pa.RecordBatch], across: bool) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                text, crc = Words(part.column(0)).grams(size, across)
                times = part.column(1).to_numpy()[text]
                sums += np.bincount(crc % buckets, times, buckets).astype(np.int64)
        seen = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(sums[seen])], names=["bucket", "n"])

    text = F.col(text_col).cast("string")
    lines = texts.select(F.explode(F.split(text, "\n")).alias("line")).where("line != ''").groupBy("line").agg(F.count("*").alias("n"))
    found = lines.mapInArrow(lambda batches: counted(batches, False), "bucket long, n long")
    if size > 1:
        whole = texts.select(text.alias("text"), F.lit(1).cast("long").alias("n"))
        found = found.unionAll(whole.mapInArrow(lambda batches: counted(batches, True), "bucket long, n long"))
    sums = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row for each bucket
        sums[bucket] = n
    return sums


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of each bucket's smoothed frequencies, in thousandths, rounded down."""
    s_all, t_all, n = float(corpus.sum()), float(target.sum()), len(corpus)
    ratios = (target + 1.0) * (s_all + n) / ((corpus + 1.0) * (t_all + n))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def weigh_documents(documents: DataFrame, gains: np.ndarray, size: int) -> DataFrame:
    """One row (doc_id, n_words, n_features, weight) per row of ``documents``."""
    names = ["doc_id", "n_words", "n_features", "weight"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                lines = pc.split_pattern(pc.fill_null(part.column(1), ""), "\n")
                coded = lines.flatten().dictionary_encode()
                distinct = Words(coded.dictionary)
                text, crc = distinct.grams(size)
                n = len(coded.dictionary)
                of_line = np.stack([
                    np.diff(distinct.starts), np.bincount(text, minlength=n),
                    np.bincount(text, gains[crc % len(gains)], n).astype(np.int64),
                ])
                upto = np.zeros((3, len(coded) + 1), np.int64)
                np.cumsum(of_line[:, coded.indices.to_numpy()], axis=1, out=upto[:, 1:])
                found = np.diff(upto[:, lines.offsets.to_numpy()], axis=1)
                if size > 1:
                    text, crc = Words(part.column(1)).grams(size, across=True)
                    found[1] += np.bincount(text, minlength=part.num_rows)
                    found[2] += np.bincount(text, gains[crc % len(gains)], part.num_rows).astype(np.int64)
                weight = found[2] // np.maximum(found[1], 1)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, (found[0], found[1], weight))], names=names)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, the same for an id in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))).cast("binary"), 256)
    part = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(part)))


def draw_documents(
    documents: DataFrame, target: DataFrame, size: int = 2, buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: int = 0
) -> DataFrame:
    """Every row of ``documents`` (doc_id, text) as (doc_id, n_words, n_features,
    weight, score, rank).

    Features are the runs of 1 to ``size`` words, hashed into ``buckets``; ``target``
    (text) sets which count for a document. Of the documents with ``least_words`` or
    more, ``percent`` in a hundred are drawn, by the highest score and then the
    smallest doc_id; ``rank`` counts them from 1 and is null for all others. A text
    without words, or a null one, weighs 0. Rows that repeat a doc_id are documents of
    their own and share its noise; a null doc_id ranks before others of its score. An
    empty table gives an empty one, and an empty target a weight by rarity alone.
    """
    gains = bucket_gains(count_features(documents, size, buckets), count_features(target, size, buckets))
    scored = materialize(
        weigh_documents(documents, gains, size).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    )
    fit = F.col("n_words") >= least_words
    # Scores are whole thousandths of a log ratio, so there are few; the noise spreads equal documents over many.
    by_score = scored.where(fit).groupBy("score").agg(F.count("*").alias("n"))
    drawn = scored.where(fit).count() * percent // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = by_score.select("score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before")).where(F.col("before") < drawn)
    placed = scored.join(places, "score", "left").withColumn("before", F.when(fit, F.col("before")))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id", "n_features", "weight"))
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    return (
        placed.where("before is not null")
        .select(*columns, rank.alias("rank"))
        .withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
        .unionAll(placed.where("before is null").select(*columns, F.lit(None).cast("long")))
    )
