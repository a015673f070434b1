"""Removal of passages that several documents share, by content-defined chunks.

A gear hash rolls over each text, and a chunk ends between two words where the hash
of the 16 bytes before is smaller than at the next places on both sides. The text
itself thus sets the cuts, so a passage falls into the same chunks wherever it
stands. Four chunks in a row (20 words on average) that stand in the same order at
an earlier place, by (doc_id, place), are a copy. The first one stays, and elsewhere
runs of copied chunks are cut out if they are long enough to be a passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import materialize

#: A run of copied chunks with fewer words stays, being a phrase and no passage.
LEAST_WORDS = 16
#: Chunks that must stand together elsewhere.
ROW = 4

#: A fixed random 16-bit number for each byte.
_GEAR = np.random.RandomState(20).randint(0, 1 << 16, 256).astype(np.uint16)
_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
#: Text that goes on for more bytes without white space, as in Chinese, can be cut
#: after a quarter of its characters, and every 12 bytes of it count as a word.
_LONG_WORD, _WORD_BYTES, _QUARTER = 24, 12, 1 << 14


def _words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, whether white space begins there, and whether it is far from any."""
    space = _SPACE[codes]
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    at = np.arange(len(codes), dtype=np.int32)
    return begins, at - np.maximum.accumulate(np.where(space, at, -1)) > _LONG_WORD


def chunk_ends(raw: bytes) -> np.ndarray:
    """Where the chunks of a text end; an empty text has none."""
    if not raw:
        return np.zeros(0, np.int64)
    codes = np.frombuffer(raw, np.uint8)
    rolled = _GEAR[codes]
    for span in (1, 2, 4, 8):  # after each step the hash covers twice as many bytes
        longer = rolled.copy()
        longer[span:] += rolled[:-span] << np.uint16(span)
        rolled = longer
    begins, far = _words(codes)
    is_character = codes & 0xC0 != 0x80
    places = np.flatnonzero(begins[1:] | far[1:] & is_character[1:] & (rolled[:-1] < _QUARTER)) + 1
    here = rolled[places - 1]
    least = np.ones(len(places), bool)
    for step in (1, 2):
        least[step:] &= here[step:] <= here[:-step]
        least[:-step] &= here[:-step] <= here[step:]
    return np.append(places[least], len(raw))


def _rows_of_chunks(raw: bytes) -> np.ndarray:
    """A digest of the ``ROW`` chunks from each chunk on, or of all if there are fewer."""
    from xxhash import xxh3_64_intdigest

    ends = chunk_ends(raw).tolist()
    each = np.array([xxh3_64_intdigest(raw[a:b].strip()) for a, b in zip([0, *ends], ends)], np.uint64)
    n = max(len(each) - ROW + 1, min(len(each), 1))
    found = np.zeros(n, np.uint64)
    for k in range(min(ROW, len(each))):
        found = found * np.uint64(0x9E3779B97F4A7C15) + each[k : k + n]
    return found


def _first_place(raw: bytes) -> int:
    """The number of a text's first chunk. It tells apart texts that share a doc_id."""
    return crc32(raw) << 31


def _local_firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digests of each text, null where the slice has a copy before."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            texts = [(t or "").encode() for t in part.column(1).to_pylist()]
            ids, starts = part.column(0).to_numpy(zero_copy_only=False), np.array([_first_place(t) for t in texts], np.int64)
            order = np.lexsort((starts, ids))
            found = [_rows_of_chunks(texts[i]) for i in order]
            sizes = [len(x) for x in found]
            flat = np.concatenate(found)
            place = np.concatenate([start + np.arange(n) for start, n in zip(starts[order], sizes, strict=True)])
            owner = np.repeat(ids[order], sizes)
            _, first, which = np.unique(flat, return_index=True, return_inverse=True)
            first = first[which]
            copied = (owner != owner[first]) | (place - place[first] >= ROW)
            offsets = pa.array(np.cumsum([0, *sizes]).astype(np.int32))
            values = pa.array(flat.view(np.int64), mask=copied)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[order]), pa.array(starts[order]), pa.ListArray.from_arrays(offsets, values)],
                names=["doc_id", "start", "digests"],
            )


def _cut_out(text: str, copied: list[int], least_words: int) -> tuple[str, list[dict[str, int]]]:
    """The text without its copied passages, and where they stood in code points."""
    raw, kept, spans = text.encode(), [], []
    ends = chunk_ends(raw).tolist()
    rows = np.array(copied, np.int64) - _first_place(raw)
    rows = rows[(rows >= 0) & (rows < len(ends))]  # others are of another text with this doc_id
    flags = np.zeros(len(ends) + 2, np.int8)
    for k in range(ROW):
        flags[np.minimum(rows + k, len(ends) - 1) + 1] = 1
    edges = np.diff(flags)
    begins, far = _words(np.frombuffer(raw, np.uint8))
    done = chars = 0
    for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1), strict=True):
        start, end = (ends[a - 1] if a else 0), ends[b - 1]
        words = np.count_nonzero(begins[start + 1 : end]) + 1 + np.count_nonzero(far[start:end]) // _WORD_BYTES
        if words < least_words:
            continue
        before, passage = raw[done:start].decode(), raw[start:end].decode()
        spans.append({"start": chars + len(before), "length": len(passage)})
        chars += len(before) + len(passage)
        kept.append(before)
        done = end
    return "".join(kept) + raw[done:].decode(), spans


def drop_repeated_passages(documents: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``documents`` with each repeated passage left in one place only.

    All columns and rows stay. ``text`` loses the passages of at least
    ``least_words`` words that stand in a document with a smaller doc_id, or
    earlier in the same one; a full copy keeps an empty text. Up to a chunk at
    either end of a passage can stay. ``cut_passages`` lists where they stood
    (start and length in code points). A null text stays null, and so does a text
    without doc_id. Rows with equal doc_id and text count as one document and keep
    their text alike. An empty table gives an empty one.
    """
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    chunks = materialize(
        rows.where("doc_id is not null").mapInArrow(_local_firsts, "doc_id long, start long, digests array<long>")
    )
    each = chunks.select("doc_id", "start", F.posexplode("digests").alias("place", "digest")).select(
        "doc_id", (F.col("start") + F.col("place")).alias("place"), "digest"
    )
    # A digest has few rows here for every slice of documents, however often it occurs.
    order = Window.partitionBy("digest").orderBy("doc_id", "place").rowsBetween(Window.unboundedPreceding, 0)
    first = F.first(F.struct("doc_id", "place")).over(order)
    later = each.where("digest is not null").withColumn("first", first).where(
        (F.col("first.doc_id") != F.col("doc_id")) | (F.col("place") - F.col("first.place") >= ROW)
    )
    copied = (
        each.where("digest is null").select("doc_id", "place").unionAll(later.select("doc_id", "place"))
        .groupBy("doc_id").agg(F.collect_set("place").alias("cut_passages"))
    )

    plain = documents.drop("cut_passages")
    text_at, n = plain.columns.index("text"), len(plain.columns)
    span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column(text_at).to_pylist(), []
            for k, places in enumerate(batch.column(n).to_pylist()):
                found: list[dict[str, int]] = []
                if places and texts[k]:
                    texts[k], found = _cut_out(texts[k], places, least_words)
                spans.append(found)
            columns = [*batch.columns[:n], pa.array(spans, span)]
            columns[text_at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
    joined = plain.join(copied, "doc_id", "left").select(*plain.columns, "cut_passages")
    return joined.mapInArrow(rebuild, schema + ", cut_passages array<struct<start: long, length: long>>")
