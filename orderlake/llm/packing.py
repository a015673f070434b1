"""Best-fit-decreasing packing of tokenized documents into fixed windows.

Documents are cut into full windows and one shorter rest each. Within a group
of documents the pieces come longest first, and each goes to the open window
with the least room that still holds it. A segment tree over the remaining
capacities finds that window in as many steps as the tree is deep.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents packed together. Their last few windows are all that stays part empty.
GROUP_DOCUMENTS = 8192


class OpenWindows:
    """Windows by remaining capacity, in a segment tree of counts."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._at: list[list[int]] = [[] for _ in range(size + 1)]
        self._size, self.opened = size, 0

    def _add(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The least remaining capacity of at least ``length`` that a window has."""
        node = length + self._leaves
        if self._count[node]:
            return length
        while node > 1:  # up, until a subtree to the right has a window
            if not node & 1 and self._count[node + 1]:
                node += 1
                while node < self._leaves:
                    node = 2 * node + (not self._count[2 * node])
                return node - self._leaves
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        """(window, offset) for a piece of ``length``; opens a window if none has room."""
        room = self._tightest(length)
        if room is None:
            room, window = self._size, self.opened
            self.opened += 1
        else:
            window = self._at[room].pop()
            self._add(room, -1)
        if room > length:
            self._at[room - length].append(window)
            self._add(room - length, 1)
        return window, self._size - room


def pack_documents(tokens: DataFrame, window: int = 2048, n_documents: int | None = None) -> DataFrame:
    """Place all ids of ``tokens`` (doc_id long, ids binary of 32-bit ids) in windows.

    One row per piece: doc_id, start (ids of the document before it), length,
    doc_tokens, sequence_id, offset (in the sequence) and ids. The pieces of a
    sequence follow one another without a gap from offset 0; the rest of the
    window is padding (see ``sequences``). A document without ids has no piece;
    rows that repeat a doc_id are packed as documents of their own; a null
    doc_id stays null. An empty table gives an empty result. ``n_documents``
    saves a count of ``tokens``, which would encode them all.
    """
    n_groups = max(1, -(-(tokens.count() if n_documents is None else n_documents) // GROUP_DOCUMENTS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, windows = None, OpenWindows(window)
        for batch in batches:
            sequence, offset = np.empty(batch.num_rows, np.int64), np.empty(batch.num_rows, np.int64)
            lengths = batch.column("length").to_pylist()
            for k, (own, length) in enumerate(zip(batch.column("part").to_pylist(), lengths, strict=True)):
                if own != group:
                    group, windows = own, OpenWindows(window)
                at, offset[k] = windows.place(length)
                sequence[k] = (own << 40) + at
            columns = [batch.column(c) for c in ("doc_id", "start", "length", "doc_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sequence), pa.array(offset), batch.column("ids")],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    n = F.coalesce(F.octet_length("ids") / 4, F.lit(0)).cast("long")
    starts = F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1, F.lit(window).cast("long")))

    def piece(start: Column) -> Column:
        ids = F.substring("ids", (4 * start + 1).cast("int"), F.lit(4 * window))
        return F.struct(start.alias("start"), F.least(n - start, F.lit(window)).alias("length"), n.alias("doc_tokens"), ids.alias("ids"))

    # Cut by Spark itself: a second Python step would hold a worker of its own for each task.
    pieces = tokens.select("doc_id", F.inline(F.transform(starts, piece)))
    # A document's pieces share no window by need, so even one huge document spreads over all groups.
    part = F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_groups)).cast("int")
    return (
        pieces.withColumn("part", part)
        .repartitionById(n_groups, F.col("part"))
        .sortWithinPartitions("part", F.desc("length"), "doc_id", "start", "ids")
        .mapInArrow(
            pack,
            "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
        )
    )


def sequences(packed: DataFrame, window: int = 2048, pad_id: int = 0) -> DataFrame:
    """The model input: one row (sequence_id, ids binary of ``window`` padded ids,
    offsets array of where a document's piece begins) per sequence."""
    piece = F.struct("offset", "ids")
    found = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(piece)).alias("p"))
    joined = F.aggregate("p", F.lit(b""), lambda a, x: F.concat(a, x["ids"]))
    pad = F.lit(int(pad_id).to_bytes(4, "little") * window)
    padded = F.concat(joined, pad).substr(F.lit(1), F.lit(4 * window))
    return found.select("sequence_id", padded.alias("ids"), F.col("p.offset").alias("offsets"))
