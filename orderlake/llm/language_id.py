"""Language identification by words first, character n-grams second.

A known word scores by its log frequency in each language. An unseen word backs
off: each of its positions takes the longest known n-gram that starts there,
from four characters down to one. The language with the highest sum wins.

That only compares the learned languages. Whether a text is in one of them at all
shows in its fit, the share of its words that the language is known to have.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.word_tokens import slices
from orderlake.session import materialize

#: (language, word) pairs that the model keeps: the most frequent words of each language, in equal shares.
MODEL_WORDS = 50_000
LONGEST_GRAM = 4
UNKNOWN = "und"

_REMEMBERED = 250_000
#: Letters, and numerals other than digits, which ``_letters`` takes out.
_LETTERS = r"[^\W\d_]+"


def _letters(words: list[str]) -> list[str]:
    """``words`` without numerals such as ² and Ⅷ, which part a word as spaces do."""
    if all(map(str.isalpha, words)):
        return words
    return "".join(c if c.isalpha() else " " for c in " ".join(words)).split()


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language: a row of ``table`` for each word and n-gram.
    ``seen`` tells for each word which languages have it."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    table: np.ndarray
    seen: np.ndarray


def _log_frequencies(counts: dict[str, Counter], languages: list[str]) -> tuple[dict[str, int], np.ndarray]:
    keys = sorted(set().union(*counts.values()))
    found = np.array([[counts[lang][k] for lang in languages] for k in keys], float).reshape(-1, len(languages))
    return {k: i for i, k in enumerate(keys)}, np.log((found + 0.1) / (found.sum(0) + 0.1 * len(keys) + 1))


def count_words(labelled: DataFrame) -> DataFrame:
    """lang, word and count of every word of the ``labelled`` rows (text, lang)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import re

        find = re.compile(_LETTERS).findall
        runs: dict[str, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for lang, found in runs.items():
                words = Counter()
                for run, n in found.items():
                    for word in _letters(find(run.lower())):
                        words[word] += n
                columns = [pa.array([lang] * len(words)), pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "word", "n"])
            runs.clear()

        for batch in batches:
            for part in slices(batch, 0):
                for text, lang in zip(*part.columns, strict=True):
                    runs[lang.as_py()].update(text.as_py().split())
                if sum(map(len, runs.values())) > _REMEMBERED:
                    yield from counted()
        yield from counted()

    texts = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string"))
    return texts.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("count"))


def fit_languages(labelled: DataFrame, words: int = MODEL_WORDS) -> LanguageModel:
    """Learn from all rows of ``labelled`` (text, lang).

    Rows without text or language are left out. The model has at most ``words``
    (language, word) pairs and their n-grams, whatever the size of the table.
    """
    counts = materialize(count_words(labelled.where("lang is not null and text is not null")))
    # How many words are more frequent than each count tells which words can be among the first,
    # so that the ranking need not sort a language's whole vocabulary in one task.
    levels = counts.groupBy("lang", "count").agg(F.count("*").alias("words"))
    n_languages = counts.select("lang").distinct().count()
    above = F.sum("words").over(Window.partitionBy("lang").orderBy(F.desc("count"))) - F.col("words")
    lowest = levels.withColumn("above", above).where(F.col("above") * n_languages < words).groupBy("lang").agg(F.min("count").alias("least"))
    first = counts.join(F.broadcast(lowest), "lang").where(F.col("count") >= F.col("least"))
    ranked = first.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word")))
    most = ranked.where(F.col("place") * n_languages <= words).select("lang", "word", "count").collect()
    of_words: dict[str, Counter] = defaultdict(Counter)
    of_grams: dict[str, Counter] = defaultdict(Counter)
    for lang, word, n in most:
        of_words[lang][word] = n
        marked = f" {word} "
        for size in range(1, LONGEST_GRAM + 1):
            for at in range(len(marked) - size + 1):
                of_grams[lang][marked[at : at + size]] += n
    languages = sorted(of_words)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)), np.zeros((0, 0), bool))
    word_rows, word_table = _log_frequencies(of_words, languages)
    gram_rows, gram_table = _log_frequencies(of_grams, languages)
    table = np.concatenate([word_table, gram_table])
    seen = np.array([[w in of_words[lang] for lang in languages] for w in word_rows])
    return LanguageModel(languages, word_rows, {g: i + len(word_table) for g, i in gram_rows.items()}, table, seen)


class _Scorer(dict):
    """Maps a run of characters without white space to its row of scores.

    A row has the summed log frequencies of the run's words in each language,
    then how many of them each language has, and last the number of words.
    """

    def __init__(self, model: LanguageModel):
        import re

        super().__init__()
        self._model, self._find = model, re.compile(_LETTERS).findall
        self.rows = np.zeros((_REMEMBERED + 1, 2 * len(model.languages) + 1), np.float32)

    def _word(self, word: str) -> np.ndarray:
        model = self._model
        row = model.words.get(word)
        if row is not None:
            return model.table[row]
        marked, found = f" {word} ", []
        for at in range(len(marked) - 1):
            for size in range(LONGEST_GRAM, 0, -1):
                row = model.grams.get(marked[at : at + size])
                if row is not None:
                    found.append(row)
                    break
        return model.table[found].sum(0) if found else np.zeros(len(model.languages))

    def __missing__(self, run: str) -> int:
        row = self[run] = len(self)
        words, n = _letters(self._find(run.lower())), len(self._model.languages)
        for word in words:
            self.rows[row, :n] += self._word(word)
            if word in self._model.words:
                self.rows[row, n:-1] += self._model.seen[self._model.words[word]]
        self.rows[row, -1] = len(words)
        return row

    def score(self, text: str | None) -> tuple[str, float, float]:
        n = len(self._model.languages)
        totals = np.zeros(2 * n + 1)
        runs = (text or "").split()
        for at in range(0, len(runs), 50_000):
            part = runs[at : at + 50_000]
            if len(self) + len(part) > _REMEMBERED:
                self.clear()
                self.rows[:] = 0
            totals += self.rows[[self[r] for r in part]].sum(0, dtype=float)
        if not totals[-1] or not self._model.languages:
            return UNKNOWN, 0.0, 0.0
        odds = np.exp(totals[:n] - totals[:n].max())
        best = int(odds.argmax())
        fit = totals[n + best] / totals[-1] + totals[-1] ** -0.5
        return self._model.languages[best], float(odds[best] / odds.sum()), min(1.0, float(fit))


def judge_documents(documents: DataFrame, model: LanguageModel, keep: Sequence[str] | None = None) -> DataFrame:
    """Each row of ``documents``, or its columns ``keep``, as ``document``, with
    lang_pred, score and fit (see ``predict_languages``)."""
    sent = documents.sparkSession.sparkContext.broadcast(model)  # its size is bounded by MODEL_WORDS
    rows = documents.select(F.col("text").cast("string").alias("text"), F.struct(keep or documents.columns).alias("document"))
    kinds = (pa.string(), pa.float64(), pa.float64())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(sent.value)
        for batch in batches:
            for part in slices(batch, 0):
                found = [scorer.score(t.as_py()) for t in part.column(0)]
                judged = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([part.column(1), *judged], names=["document", "lang_pred", "score", "fit"])

    fields = T.StructType([rows.schema["document"]]).add("lang_pred", "string").add("score", "double").add("fit", "double")
    return rows.mapInArrow(predict, fields)


def predict_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred, score (its posterior, 0 to 1) and fit of every document.

    The fit is the share of words that the language is known to have, plus what
    chance may take from it in a text of so few words; it is at most 1.
    Only the text counts. A null text, or one without a letter, is ``und`` with
    score and fit 0. Ties go to the language that sorts first. Repeated rows are scored
    alike, and an empty table gives an empty one.
    """
    judged = judge_documents(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), model, ["doc_id"])
    return judged.select("document.doc_id", "lang_pred", "score", "fit")


def least_fits(labelled: DataFrame) -> dict[str, float]:
    """The fit under which a text is not in a language, for each language.

    One half of the labelled documents shows how well a model of the other half
    fits texts that it has not seen; every document is in one of them. The bound lies
    twice as far below their median as their lowest hundredth does.
    """
    known = labelled.where("lang is not null and text is not null")
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))
    model = fit_languages(known.where(half == 0))
    found = predict_languages(known.where(half == 1), model).where(F.col("lang_pred") != UNKNOWN)
    fits = found.groupBy("lang_pred").agg(F.percentile_approx("fit", [0.01, 0.5], 10_000).alias("fits")).collect()
    return {r["lang_pred"]: 2 * r["fits"][0] - r["fits"][1] for r in fits}
