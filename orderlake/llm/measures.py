"""Counts that describe how a text is written, taken in one pass over whole texts.

Words are runs of characters other than ASCII white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 8
_SPACE = b" \t\n\r\x0b\x0c"
_SYMBOLS = b"#*$%&|<>"

#: column -> what it counts
MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in 8-word windows found at least twice in the text",
    "n_capitals": "letters A to Z",
    "n_exclamations": "exclamation marks",
    "n_stuttered": "words equal to the word before them",
}


def _windows(ids: np.ndarray, exact: bool) -> np.ndarray:
    """A key for each 8-word window: equal windows have equal keys, and with
    ``exact`` different windows have different keys."""
    for gap in (1, 2, 4):
        if exact:
            ids = np.unique(ids, return_inverse=True)[1].astype(np.int64)
            ids = ids[:-gap] * (len(ids) + 1) + ids[gap:]
        else:
            ids = ids[:-gap] * np.int64(0x9E3779B97F4A7C1 + 2 * gap) + ids[gap:]
    return ids


def repeated_words(ids: np.ndarray) -> int:
    """How many words lie in an 8-word window that occurs at least twice; ``ids``
    numbers the distinct words."""
    if len(ids) <= WINDOW:
        return 0
    quick = np.sort(_windows(ids, exact=False))
    if not (quick[1:] == quick[:-1]).any():
        return 0
    _, which, counts = np.unique(_windows(ids, exact=True), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    edge = np.zeros(len(ids) + 1, np.int64)
    edge[starts] += 1
    edge[starts + WINDOW] -= 1
    return int((np.cumsum(edge) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; a null text is empty and counts nothing."""
    raw = (text or "").encode()
    words = raw.split()  # bytes split at ASCII white space only
    if not words:
        return (0,) * len(MEASURES)
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    lines = [x for x in raw.split(b"\n") if x.strip()]
    letters = np.frombuffer(raw, np.uint8)
    return (
        len(words),
        len(text or "") - sum(raw.count(c) for c in _SPACE),
        sum(raw.count(c) for c in _SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(ids),
        int(((letters - 65) < 26).sum()),
        raw.count(b"!"),
        int((ids[1:] == ids[:-1]).sum()),
    )


def measure_texts(documents: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, the columns ``keep`` and the ``MEASURES`` (long) of every document.

    A null text counts as empty. Repeated rows stay; an empty table gives an
    empty one; other columns, also those named like a measure, are left out.
    """
    columns = ["doc_id", *keep]
    head = ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(t.as_py()) for t in batch.column(len(columns))]
            counts = np.array(found, np.int64).reshape(-1, len(MEASURES)).T
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(columns)], *[pa.array(c) for c in counts]], names=[*columns, *MEASURES]
            )

    rows = documents.select(*columns, F.col("text").cast("string"))
    return rows.mapInArrow(count, head + "".join(f", {m} long" for m in MEASURES))
