"""Token ids of whole texts from a ``tokenizers`` file, one word at a time.

A tokenizer that drops white space encodes a text as the concatenation of its
words' ids, so each Python worker remembers the ids of the words that it has
met and runs the tokenizer only on new ones.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that a worker remembers, at about 200 bytes each; then it starts anew.
REMEMBERED_WORDS = 400_000
#: Text that is encoded at once, about; its distinct words are looked up once.
SLICE_BYTES = 8 << 20

#: A letter before an ASCII sign other than an apostrophe, where one word ends and another begins.
WORD_END = r"([A-Za-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~])"


class WordEncoder(dict):
    """Maps a run of characters without spaces to its ids as ``<u4`` bytes."""

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        probe = " \n Tokens.  beyond, ÉTÉ!! "
        whole = self._tokenizer.encode(probe, add_special_tokens=False).ids
        if self.encode(pa.array([probe]), 0)[0].as_py() != struct.pack(f"<{len(whole) + 1}I", *whole, 0):
            raise ValueError(f"{path} does not encode lower-case words apart from white space and signs")

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha() and word.islower():  # one word for the model as it stands
            ids = [t.id for t in self._model.tokenize(word)]
        else:
            ids = self._tokenizer.encode(word, add_special_tokens=False).ids
        found = self[word] = struct.pack(f"<{len(ids)}I", *ids)
        return found

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """The ids of each text and ``end_id``, as little-endian unsigned 32-bit integers."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        parted = pc.ascii_lower(pc.replace_substring_regex(texts, WORD_END, r"\1 \2"))
        # A combining mark may join a capital but not its small letter, or the other way round.
        marked = pc.match_substring_regex(texts, r"\p{M}")
        words = pc.split_pattern(pc.if_else(marked, texts, parted), " ")
        coded = words.flatten().dictionary_encode()
        ids = self.__getitem__
        table = pa.array([ids(w) for w in coded.dictionary.to_pylist()], pa.binary())
        values, ends = join_runs(table, coded.indices, words.offsets.to_numpy())
        closed = np.insert(values.view("<u4"), ends[1:] // 4, end_id).astype("<u4", copy=False)
        ends = (ends + 4 * np.arange(len(ends))).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(closed)])


def join_runs(table: pa.Array, which: pa.Array, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries ``which`` of a binary ``table`` end to end, and where in those
    bytes the entries numbered ``ends`` begin."""
    taken = table.take(which)
    _, offsets, values = taken.buffers()
    starts = np.frombuffer(offsets, np.int32, len(taken) + 1, 4 * taken.offset) if offsets else np.zeros(1, np.int32)
    flat = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    return flat[starts[0] : starts[-1]], starts[ends].astype(np.int64) - starts[0]


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of at most 2048 rows and about 8 MB of ``column``, one row at least."""
    rows = max(1, min(2048, batch.num_rows * SLICE_BYTES // max(1, batch.column(column).nbytes)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for ``path``."""
    return WordEncoder(path)


def encode_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row (doc_id long, ids binary) per row of ``documents``.

    ``ids`` holds the whole text's ids and then ``end_id``, as little-endian
    unsigned 32-bit integers. A null text counts as empty: its row holds
    ``end_id`` alone. Other columns are ignored, repeated rows stay, and an
    empty table gives an empty one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for part in slices(batch, 1):
                ids = encoder.encode(part.column(1), end_id)
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["doc_id", "ids"])

    rows = documents.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")
    )
    return rows.mapInArrow(encode, "doc_id long, ids binary")


def id_count(ids: Column) -> Column:
    """How many 32-bit ids a binary column holds."""
    return (F.octet_length(ids) / 4).cast("long")
