"""Byte-level BPE encoding by replaying the merges over a whole word list.

A task gathers the distinct pieces (matches of the split pattern) of many
documents that it has not met yet, lays their bytes end to end as tokens, and
builds an inverted index from each adjacent token pair to the positions where it
stands. It then takes the pairs in rank order and applies each merge wherever
its pair stands, updating only the two neighbours. Every piece is thus merged
once, however often it occurs.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.word_tokens import WORD_END, join_runs, slices

#: How the public byte-level vocabularies cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A single space with no word after it. The signs beyond ASCII are white space to the pattern too.
_JOINED = r" (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|\z)|\x00"
_MARK = "\0"

#: Words that a worker remembers, at about 250 bytes each; then it starts anew.
REMEMBERED_WORDS = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to id, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (x.split() for x in lines if x.strip())}


class _Merges(dict):
    """Maps a pair of tokens to the token that they merge into, or -1. Its id is
    also the merge's rank. Token -1 stands between pieces and merges with none."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self._ranks, self._bytes = ranks, {i: t for t, i in ranks.items()}

    def __missing__(self, pair: tuple[int, int]) -> int:
        if len(self) > 300_000:
            self.clear()
        a, b = pair
        found = self[pair] = -1 if a < 0 or b < 0 else self._ranks.get(self._bytes[a] + self._bytes[b], -1)
        return found


class MergeReplay:
    """Applies the merges of a vocabulary to many pieces at once."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks, self._merges = ranks, _Merges(ranks)
        single = [ranks[bytes([b])] for b in range(256)]
        self._single = np.array(single, np.int32)
        self._first = np.array([[self._merges[a, b] for b in single] for a in single], np.int32)

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of each piece, as little-endian 32-bit integers."""
        known = self._ranks.get
        found = [None if (i := known(p)) is None else pack("<i", i) for p in pieces]
        rest = [k for k, ids in enumerate(found) if ids is None]
        if rest:
            for k, ids in zip(rest, self._replay([pieces[k] for k in rest]), strict=True):
                found[k] = ids
        return found

    def _replay(self, pieces: list[bytes]) -> list[bytes]:
        raw = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
        ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        tokens = self._single[raw]
        tokens[ends] = -1
        pairs = np.full(len(raw), -1, np.int32)
        pairs[:-1] = self._first[raw[:-1], raw[1:]]
        pairs[ends] = pairs[ends - 1] = -1

        # The inverted index: merged token -> positions of the pairs that merge into it.
        order = np.argsort(pairs, kind="stable")
        merged_ids, starts = np.unique(pairs[order], return_index=True)
        where = {
            m: at.tolist()
            for m, at in zip(merged_ids.tolist(), np.split(order, starts[1:]), strict=True)
            if m >= 0
        }
        waiting = sorted(where)
        token, pair, merges = tokens.tolist(), pairs.tolist(), self._merges
        after, before = list(range(1, len(raw) + 1)), list(range(-1, len(raw)))
        while waiting:
            merged = heapq.heappop(waiting)
            for at in sorted(where.pop(merged)):
                if pair[at] != merged:
                    continue  # a neighbour has been merged meanwhile
                gone = after[at]
                right, left = after[gone], before[at]  # before the first piece comes the last mark
                token[at], token[gone], pair[gone] = merged, -2, -1
                after[at], before[right] = right, at
                pair[left] = new = merges[token[left], merged]
                if new >= 0:
                    if new in where:
                        where[new].append(left)
                    else:
                        where[new] = [left]
                        heapq.heappush(waiting, new)
                pair[at] = new = merges[merged, token[right]]
                if new >= 0:
                    if new in where:
                        where[new].append(at)
                    else:
                        where[new] = [at]
                        heapq.heappush(waiting, new)
        tokens = np.array(token, "<i4")
        left_over = tokens >= 0
        ids = tokens[left_over].tobytes()
        upto = [0, *(4 * np.cumsum(left_over)[ends]).tolist()]
        return [ids[a:b] for a, b in zip(upto, upto[1:])]


class PieceEncoder(dict):
    """Maps a run of characters to its ids as ``<i4`` bytes."""

    def __init__(self, path: str, pattern: str):
        super().__init__()
        import regex

        self._replay = MergeReplay(read_ranks(path))
        self._split = regex.compile(pattern).findall
        self._by_word = pattern == SPLIT_PATTERN

    def _runs(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Runs that the pattern never matches across, end to end, and where each
        text's begin: words with the space before them and the signs after words, or
        the matches themselves where white space is not single spaces."""
        if not self._by_word:
            found = pa.array([self._split(t) for t in texts.to_pylist()], pa.list_(pa.string()))
            return found.flatten(), found.offsets.to_numpy()
        # A space before white space or the end belongs to a longer match.
        joined = pc.match_substring_regex(texts, _JOINED).to_numpy(zero_copy_only=False)
        plain = pc.if_else(pa.array(~joined), texts, "")
        # The mark takes the place of the space that the split removes.
        parted = pc.replace_substring_regex(pc.replace_substring(plain, " ", _MARK + " "), WORD_END, rf"\1{_MARK}\2")
        runs = pc.split_pattern(parted, _MARK)
        if joined.any():
            which = np.flatnonzero(joined)
            other = pa.array([self._split(t) for t in texts.take(pa.array(which)).to_pylist()], pa.list_(pa.string()))
            order = np.arange(len(texts))
            order[which] = len(texts) + np.arange(len(which))
            runs = pa.concat_arrays([runs, other]).take(pa.array(order))
        return runs.flatten(), runs.offsets.to_numpy()

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text, as a list of 32-bit integers."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        runs, ends = self._runs(pc.fill_null(texts, ""))
        coded = runs.dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [w for w in words if w not in self]
        split = [self._split(w) for w in new]
        pieces = list({p for found in split for p in found if p not in self})
        for piece, ids in zip(pieces, self._replay.encode([p.encode() for p in pieces]), strict=True):
            self[piece] = ids
        for word, found in zip(new, split, strict=True):
            if len(found) != 1:
                self[word] = b"".join([self[p] for p in found])
        table = pa.array([self[w] for w in words], pa.binary())
        values, at = join_runs(table, coded.indices, ends)
        return pa.ListArray.from_arrays(pa.array((at // 4).astype(np.int32)), pa.array(values.view("<i4")))


@lru_cache(maxsize=2)
def piece_encoder(path: str, pattern: str) -> PieceEncoder:
    """This worker's encoder for the vocabulary at ``path``."""
    return PieceEncoder(path, pattern)


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> pa.Array:
    """The bytes of each id; null where the vocabulary has none."""
    ranks = read_ranks(path)
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return pa.array(tokens, pa.binary())


def _decoded(tokens: pa.Array, ids: pa.Array) -> pa.Array:
    """The bytes that each list of ids stands for."""
    ids = pc.fill_null(ids, pa.scalar([], ids.type))
    flat = ids.flatten()
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(ids).to_numpy())]).astype(np.int64)
    if tokens.null_count and tokens.take(flat).null_count:
        raise ValueError("the vocabulary lacks an id of a text")
    values, at = join_runs(tokens, flat, ends)
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(values)])


def encode_bytes(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, decode: bool = False
) -> DataFrame:
    """One row (doc_id long, ids array<int>) per row of ``documents`` (doc_id, text).

    Ids are those of the whole text without special tokens: their strings in a
    text are ordinary text. A null or empty text has no ids. Repeated rows stay,
    other columns are ignored, and an empty table gives an empty one. ``decode``
    adds what ``decode_bytes`` makes of the ids, in the same pass.
    """
    names = ["doc_id", "ids", "decoded"] if decode else ["doc_id", "ids"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(ranks_path, pattern)
        for batch in batches:
            for part in slices(batch, 1):
                ids = encoder.encode(part.column(1))
                also = [_decoded(_token_bytes(ranks_path), ids)] if decode else []
                yield pa.RecordBatch.from_arrays([part.column(0), ids, *also], names=names)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids array<int>" + ", decoded binary" * decode)


def decode_bytes(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with a column ``decoded``: the bytes that the ids stand for.

    Null ids decode to no bytes; an id outside the vocabulary fails.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                decoded = _decoded(_token_bytes(ranks_path), part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), decoded], names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")
