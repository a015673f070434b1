"""Packing of tokenized documents under several limits at once.

A sequence may hold so many tokens, so many documents and so much attention cost
(the squares of its pieces' lengths, since a piece attends only to itself). A piece
and the room left in a bin are vectors over these three. Pieces come largest first,
and among the bins that hold a piece under every limit we take the one that it
fills best: with the least norm of what would then be left, or with the largest
weighted dot product of the piece and the room.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.word_tokens import WORD_END, join_runs, slices

#: Documents packed together. Their last few bins are all that stays part empty.
GROUP_DOCUMENTS = 16384
#: Runs of characters that a worker remembers, at about 200 bytes each, and their greatest length.
REMEMBERED_RUNS, REMEMBERED_LENGTH = 400_000, 40

_SPACES = r"\s\x0b\x1c-\x1f\x{85}\p{Z}"
#: A space before a character that is no white space: a byte-level vocabulary begins a word there.
_WORD_START = rf" ([^{_SPACES}])"
_OTHER_SPACE = rf" (?:[{_SPACES}]|\z)"
_MARK = "\0"

#: How byte-level vocabularies write a byte: visible Latin-1 characters as they are, the others from U+0100 on.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SIGNS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _VISIBLE)}


class RunEncoder(dict):
    """Maps a run of characters to its ids as ``<u4`` bytes. A run is a word with the
    space before it, or what stands between such words."""

    def __init__(self, path: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._merged = self._tokenizer.model.tokenize
        probe = " \n Tokens.  beyond,\t ÉTÉ!!   x 12% it's 　y  "
        whole = np.array([*self._tokenizer.encode(probe, add_special_tokens=False).ids, 0], "<u4").tobytes()
        if self.encode(pa.array([probe]), 0)[0].as_py() != whole:
            raise ValueError(f"{path} does not encode words with the space before them apart")

    def _ids(self, run: str) -> bytes:
        if run[run[:1] == " " :].isalpha():  # one word for the merges as it stands
            ids = [token.id for token in self._merged(run.encode().decode("latin-1").translate(BYTE_SIGNS))]
        else:
            ids = self._tokenizer.encode(run, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """The ids of each text and ``end_id``, as little-endian unsigned 32-bit integers."""
        texts = pc.fill_null(texts, "")
        if pc.any(pc.match_substring(texts, _MARK)).as_py():
            runs = pa.array([[t] for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            odd = pc.match_substring_regex(texts, _OTHER_SPACE)
            marked = pc.if_else(
                odd,
                pc.replace_substring_regex(pc.if_else(odd, texts, ""), _WORD_START, _MARK + r" \1"),
                pc.replace_substring(pc.if_else(odd, "", texts), " ", _MARK + " "),
            )
            runs = pc.split_pattern(pc.replace_substring_regex(marked, WORD_END, rf"\1{_MARK}\2"), _MARK)
        coded = runs.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        found = {w: self._ids(w) for w in words if w not in self}
        table = pa.array([found[w] if w in found else self[w] for w in words], pa.binary())
        if len(self) + len(found) > REMEMBERED_RUNS:
            self.clear()
        self.update((w, ids) for w, ids in found.items() if len(w) <= REMEMBERED_LENGTH)
        values, ends = join_runs(table, coded.indices, runs.offsets.to_numpy())
        closed = np.insert(values.view("<u4"), ends[1:] // 4, end_id).astype("<u4", copy=False)
        ends = (ends + 4 * np.arange(len(ends))).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(closed)])


@lru_cache(maxsize=1)
def run_encoder(path: str) -> RunEncoder:
    """This worker's encoder for ``path``."""
    return RunEncoder(path)


class OpenBins:
    """Bins with room left, as vectors over all limits."""

    def __init__(self, limits: Sequence[int], weights: Sequence[float], by_dot: bool = False):
        self._limits = np.array(limits, np.int64)[:, None]
        self._scale = (np.array(weights, float)[:, None] / self._limits) ** 2
        self._by_dot = by_dot
        self._room = np.empty((len(limits), 1024), np.int64)
        self._number = np.empty(1024, np.int64)
        self._open = self.opened = 0

    def place(self, piece: Sequence[int]) -> tuple[int, int]:
        """(bin, offset) for a piece, its first measure being the length; opens a
        bin if none holds the piece under every limit."""
        size = np.array(piece, np.int64)[:, None]
        room = self._room[:, : self._open]
        fits = np.flatnonzero((room >= size).all(axis=0))
        if len(fits):
            left = room[:, fits]
            worth = -(self._scale * size * left) if self._by_dot else self._scale * (left - size) ** 2
            at = fits[worth.sum(axis=0).argmin()]
        else:
            if (size > self._limits).any():
                raise ValueError(f"no bin of {self._limits[:, 0].tolist()} holds a piece of {list(piece)}")
            if self._open == self._room.shape[1]:
                self._room = np.concatenate([self._room, np.empty_like(self._room)], axis=1)
                self._number = np.concatenate([self._number, np.empty_like(self._number)])
            at = self._open
            self._room[:, at], self._number[at] = self._limits[:, 0], self.opened
            self._open, self.opened = self._open + 1, self.opened + 1
        number, offset = int(self._number[at]), int(self._limits[0, 0] - self._room[0, at])
        self._room[:, at] -= size[:, 0]
        if not self._room[:, at].all():  # full: the last open bin takes its place
            self._open -= 1
            self._room[:, at], self._number[at] = self._room[:, self._open], self._number[self._open]
        return number, offset


def document_pieces(documents: DataFrame, tokenizer_path: str, end_id: int, window: int) -> DataFrame:
    """One row (doc_id, piece, start, length, ids) per piece of each document's ids and
    ``end_id``. Only documents longer than ``window`` are cut: into full windows,
    after a first piece that may be shorter. A null text counts as empty."""
    names = ["doc_id", "piece", "start", "length", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = run_encoder(tokenizer_path)
        for batch in batches:
            for part in slices(batch, 1):
                ids = encoder.encode(part.column(1), end_id)
                ends = np.frombuffer(ids.buffers()[1], np.int32).astype(np.int64) // 4
                tokens = np.diff(ends)
                pieces = -(-tokens // window)
                row = np.repeat(np.arange(len(tokens)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                # Counted from the document's end, all pieces but the first are full.
                start = np.maximum(tokens[row] - (pieces[row] - piece) * window, 0)
                length = np.append(start[1:], 0)
                last = piece == pieces[row] - 1
                length[last] = tokens[row][last]
                length -= start
                offsets = np.append(ends[row] + start, ends[-1]).astype(np.int32) * 4
                cut_ids = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(offsets), ids.buffers()[2]])
                columns = [part.column(0).take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length)]
                yield pa.RecordBatch.from_arrays([*columns, cut_ids], names=names)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack_pieces(
    pieces: DataFrame,
    n_documents: int,
    window: int,
    most_documents: int | None = None,
    most_attention: int | None = None,
    weights: Sequence[float] = (1.0, 0.01, 0.01),
    by_dot: bool = False,
) -> DataFrame:
    """``pieces`` (see ``document_pieces``) with sequence_id and offset.

    A sequence holds at most ``window`` tokens, ``most_documents`` pieces and
    ``most_attention`` as the sum of squared lengths; without a figure the last two
    never bind. ``weights`` say how much the room under each limit counts, and
    ``by_dot`` chooses bins by dot product instead of by norm. Pieces follow one
    another in a sequence without a gap from offset 0. ``n_documents`` sets how many
    groups are packed apart. Rows that repeat a doc_id are documents of their own, a
    null doc_id stays null, and no pieces give no rows. A piece over a limit fails.
    """
    limits = (window, most_documents or window, most_attention or window**2)
    n_groups = max(1, -(-n_documents // GROUP_DOCUMENTS))
    names = ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, bins = None, None
        for batch in batches:
            placed = np.empty((2, batch.num_rows), np.int64)
            for k, (own, length) in enumerate(zip(batch.column(0).to_pylist(), batch.column(4).to_pylist(), strict=True)):
                if own != group:
                    group, bins = own, OpenBins(limits, weights, by_dot)
                number, placed[1, k] = bins.place((length, 1, length * length))
                placed[0, k] = (own << 32) + number
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(placed[0]), pa.array(placed[1])], names=names)

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_groups)).cast("int").alias("group")
    return (
        pieces.select(group, "doc_id", "piece", "start", "length", "ids")
        .repartitionById(n_groups, F.col("group"))
        .sortWithinPartitions("group", F.desc("length"), "doc_id", "piece", "ids")
        .mapInArrow(pack, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")
    )
