"""The trie of all conversations' openings: who shares them, and what sharing saves.

Each conversation becomes a key of 16 bytes a turn. Sorted by these keys, the
conversations that start alike are neighbours, and how many turns two
neighbours share (LCP) says all about the trie. A sparse table answers any
range minimum of the LCPs at once, so each prefix finds the first and the last
conversation that starts with it by two binary searches of its own.

Blocks of the sorted keys are worked on apart. Every figure of a node is a sum
over its conversations, so a node that reaches a block's edge is the sum of its
parts, corrected by what the neighbours at each edge share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import run_folder

#: Conversations, and about how many bytes of keys, whose part of the trie is built at once.
BLOCK_ROWS = 1 << 16
BLOCK_BYTES = 32 << 20

TURN_BYTES = 16
_PARTS = (
    "block long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,"
    " saved_bytes long, ends array<long>, node binary, parent binary, first_key binary, last_key binary"
)
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_bytes")


class PrefixTrie(NamedTuple):
    """``nodes``: one row per node (see ``prefix_trie``). ``ends``: for nodes whose
    ``ends`` is null, the conversations that end there, as rows (conv_id, depth,
    block, ends) whose blocks and ids ascend."""

    nodes: DataFrame
    ends: DataFrame


class RangeMinimum:
    """A sparse table: row k holds the minimum of every run of 2**k values."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << len(self.rows) - 1 <= len(values):
            half, last = 1 << len(self.rows) - 1, self.rows[-1]
            self.rows.append(np.minimum(last[:-half], last[half:]))

    def over(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The minimum of each run ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.rows[0].dtype)
        for k in np.unique(level).tolist():
            at = level == k
            found[at] = np.minimum(self.rows[k][first[at]], self.rows[k][last[at] - (1 << k) + 1])
        return found

    def last_alike(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The last row up to which all LCPs after ``at`` are at least ``depth``."""
        found = at.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            row = self.rows[k]
            fits = found + 1 < len(row)
            fits[fits] = row[found[fits] + 1] >= depth[fits]
            found[fits] += 1 << k
        return found

    def first_alike(self, at: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The first row from which all later LCPs up to ``at`` are at least ``depth``."""
        found = at.copy()
        for k in range(len(self.rows) - 1, -1, -1):
            fits = found >= 1 << k
            fits[fits] = self.rows[k][found[fits] - (1 << k) + 1] >= depth[fits]
            found[fits] -= 1 << k
        return found


def _turns(key: bytes) -> np.ndarray:
    return np.frombuffer(key, ">u8").reshape(-1, 2)


def _path(key: bytes, depth: int) -> list[bytes]:
    """A digest for each prefix of ``key``, from no turns to ``depth``."""
    state = hashlib.blake2b(digest_size=16)
    found = [state.digest()]
    for at in range(0, TURN_BYTES * depth, TURN_BYTES):
        state.update(key[at : at + TURN_BYTES])
        found.append(state.digest())
    return found


def _shared_turns(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each row shares with the row before it; -1 for the first row."""
    most = np.minimum(lengths[1:], lengths[:-1])
    ends = np.cumsum(most)
    row = np.repeat(np.arange(len(most)), most)
    place = np.arange(len(row)) - np.repeat(ends - most, most)
    unlike = np.flatnonzero((turns[starts[row] + place] != turns[starts[row + 1] + place]).any(axis=1))
    rows, first = np.unique(row[unlike], return_index=True)
    most[rows] = place[unlike[first]]
    return np.concatenate([[-1], most])


def _block_nodes(block: int, ids: np.ndarray, keys: pa.Array) -> pa.RecordBatch:
    """All nodes of a block of sorted keys, with the sums over its own rows. The
    last row holds the block's first and last key."""
    n = len(ids)
    lengths = np.diff(np.frombuffer(keys.buffers()[1], np.int32, n + 1, 4 * keys.offset)).astype(np.int64) // TURN_BYTES
    first_key, last_key = keys[0].as_py(), keys[n - 1].as_py()
    turns = _turns(b"".join(keys.to_pylist()))
    starts = np.cumsum(lengths) - lengths
    lcp = _shared_turns(turns, starts, lengths)

    # A node begins at each row for every depth beyond what the row before it shares.
    own = lengths - lcp
    first_node = np.cumsum(own) - own
    low = np.repeat(np.arange(n), own)
    depth = np.arange(own.sum()) - first_node[low] + lcp[low] + 1
    alike = RangeMinimum(lcp)
    high = alike.last_alike(low, depth)
    over = alike.first_alike(low, depth - 1)
    parent = first_node[over] + depth - 2 - lcp[over]
    parent[0] = -1  # the root
    lowest = RangeMinimum(ids).over(low, high)

    text_bytes = np.concatenate([[0], np.cumsum((turns[:, 1] & 0xFFFFFFFF).astype(np.int64))])
    shared = np.cumsum(text_bytes[starts + np.maximum(lcp, 0)] - text_bytes[starts])
    above = text_bytes[starts[low] + np.maximum(depth - 1, 0)] - text_bytes[starts[low]]
    ended = np.concatenate([[0], np.cumsum(np.append(lcp[1:], -1) < lengths)])
    copies = np.diff(np.append(np.flatnonzero(own), n))  # equal keys follow one another
    ends = np.zeros(len(low) + 1, np.int32)
    ends[1 + (first_node + own - 1)[own > 0]] = copies

    # Nodes at an edge may go on in the next block; a digest of their turns names them there.
    top, bottom = _path(first_key, int(lengths[0])), _path(last_key, int(lengths[-1]))
    name = np.where(low == 0, depth, np.where(high == n - 1, len(top) + depth, -1))
    names = pa.array([*top, *bottom], pa.binary())
    parent_name = np.where(parent < 0, -1, name[parent])

    def named(which: np.ndarray) -> pa.Array:
        return names.take(pa.array(which, mask=which < 0))

    nothing = pa.nulls(len(low), pa.binary())
    columns = [
        pa.array(np.full(len(low), block)), pa.array(lowest), pa.array(depth),
        pa.array(lowest[parent], mask=(parent < 0) | (parent_name >= 0)),
        pa.array(high - low + 1), pa.array(np.bincount(parent[1:], minlength=len(low))), pa.array(ended[high + 1] - ended[low]),
        pa.array(shared[high] - shared[low] - (high - low) * above),
        pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(ids)),
        named(name), named(parent_name), nothing, nothing,
    ]
    edge = [pa.array([block]), *[pa.nulls(1, c.type) for c in columns[1:11]]]
    edge += [pa.array([first_key], pa.binary()), pa.array([last_key], pa.binary())]
    names_ = [part.split()[0] for part in _PARTS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.concat_arrays([a, b]) for a, b in zip(columns, edge, strict=True)], names=names_)


def _trie_parts(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.RecordBatch]:
    """The nodes of each block of a partition of sorted (conv_id, key) rows."""
    block, held = TaskContext.get().partitionId() << 32, []

    def build() -> pa.RecordBatch:
        whole = pa.Table.from_batches(held).combine_chunks()
        return _block_nodes(block, whole.column(0).chunk(0).to_numpy(), whole.column(1).chunk(0))

    for batch in batches:
        for at in range(0, batch.num_rows, block_rows):
            held.append(batch.slice(at, block_rows))
            if sum(b.num_rows for b in held) >= block_rows or sum(b.nbytes for b in held) >= BLOCK_BYTES:
                yield build()
                block, held = block + 1, []
    if held:
        yield build()


def _edge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the parts of a node counted twice, or did not see, at the edge between
    two blocks: (node, n_convs, n_children, n_leaves, saved_bytes) for each prefix that
    the last key before the edge shares with the first one after it."""
    for batch in batches:
        for before, after in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = _turns(before), _turns(after)
            most = min(len(a), len(b))
            unlike = np.flatnonzero((a[:most] != b[:most]).any(axis=1))
            both = int(unlike[0]) if len(unlike) else most
            said = (b[:both, 1] & 0xFFFFFFFF).astype(np.int64)
            saved = np.append(np.cumsum(said[::-1])[::-1], 0)
            saved = np.concatenate([saved[:1], saved[:both]])
            n = both + 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(_path(after, both), pa.binary()), pa.array(np.zeros(n, np.int64)),
                    pa.array(-(np.arange(n) < both).astype(np.int64)), pa.array(np.full(n, -int(both == len(a)))), pa.array(saved),
                ],
                names=["node", *_SUMS],
            )


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, key): 12 bytes of digest and 4 of text length for each turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    code = F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    said = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", code.alias("code")).alias("said"))
    if conversations is not None:
        alone = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(said.schema["said"].dataType).alias("said"))
        said = said.unionAll(alone.distinct())
    keys = said.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return keys.select("conv_id", F.unhex(F.array_join("said.code", "")).alias("key"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> PrefixTrie:
    """The trie of ``turns`` (conv_id, turn, role, text).

    A conversation is the sequence of its (role, text) in the order of ``turn``, null
    first; turns with one number come in an order that their content sets. A null
    role or text is an empty one. Rows without a conv_id belong to no conversation.
    ``conversations`` may name further ones (conv_id), which have no turns. Repeated
    rows are turns of their own, other columns are ignored, and no conversations
    make no trie.

    Each distinct sequence of first turns is a node, from the root without turns:
    conv_id, the smallest of the conversations that start with it, and depth name it;
    parent_conv_id (null for the root); n_convs; n_children; n_leaves, the nodes
    without children in its subtree; saved_bytes, the text bytes that need no second
    reading when its subtree's turns are read once a node; and ends, the ascending
    ids of the conversations that end there. A conversation's key must fit in a
    task's memory (16 bytes a turn), its texts need not.
    """
    folder = run_folder(turns.sparkSession, "prefix-trie")
    keys = conversation_keys(turns, conversations)
    in_order = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    in_order.mapInArrow(lambda batches: _trie_parts(batches, block_rows), _PARTS).write.parquet(folder)
    parts = turns.sparkSession.read.parquet(folder)

    # One row for each block.
    edges = parts.where("first_key is not null").select(
        F.lag("last_key").over(Window.orderBy("block")).alias("before"), F.col("first_key").alias("after")
    )
    corrections = edges.where("before is not null").mapInArrow(
        _edge_sums, "node binary, n_convs long, n_children long, n_leaves long, saved_bytes long"
    )
    cut = parts.where("node is not null")
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("conv_id", "long"), ("depth", "long"), ("parent", "binary"))]
    whole = (
        cut.select("node", *_SUMS, "conv_id", "depth", "parent")
        .unionAll(corrections.select("node", *_SUMS, *nothing))
        .groupBy("node")
        .agg(*[F.sum(c).alias(c) for c in _SUMS], *[F.min(c).alias(c) for c in ("conv_id", "depth", "parent")])
    )
    lowest = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    # Keyed by block as well, so that the children of a common opening stay spread out.
    in_block = cut.select("block", F.col("node").alias("parent")).join(lowest, "parent")
    columns = ["conv_id", "depth", "parent_conv_id", *_SUMS]
    inner = parts.where("node is null and first_key is null")
    nodes = (
        inner.where("parent is null").select(*columns, "ends")
        .unionAll(inner.where("parent is not null").drop("parent_conv_id").join(in_block, ["block", "parent"]).select(*columns, "ends"))
        .unionAll(whole.join(lowest, "parent", "left").select(*columns, F.lit(None).cast("array<long>")))
    )
    ends = cut.where("size(ends) > 0").select("node", "block", "ends").join(whole.select("node", "conv_id", "depth"), "node")
    return PrefixTrie(nodes, ends.select("conv_id", "depth", "block", "ends"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node, over the texts of rows that follow one another."""
    node, state = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        values = [[node[0]], [node[1]], [state.hexdigest()]]
        return pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["conv_id", "depth", "sha256"])

    for batch in batches:
        for conv, depth, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (conv, depth) == node:
                state.update(b",")
            else:
                if node:
                    yield row()
                node, state = (conv, depth), hashlib.sha256()
            state.update(text.encode())
    if node:
        yield row()


def trie_report(trie: PrefixTrie) -> DataFrame:
    """The trie's nodes, each with a checksum in place of the list of conversations
    that end there: the SHA-256 of their ids, joined by commas."""
    ids = F.array_join(F.col("ends").cast("array<string>"), ",")
    long = (
        trie.ends.select("conv_id", "depth", "block", ids.alias("ids"))
        .repartition("conv_id", "depth")
        .sortWithinPartitions("conv_id", "depth", "block")
        .select("conv_id", "depth", "ids")
        .mapInArrow(_digests, "conv_id long, depth long, sha256 string")
    )
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens")]
    inner = trie.nodes.where("ends is not null").select(*columns, F.sha2(ids.cast("binary"), 256).alias("ends_sha256"))
    cut = trie.nodes.where("ends is null").join(long, ["conv_id", "depth"], "left")
    return inner.unionAll(cut.select(*columns, F.coalesce("sha256", F.sha2(F.lit(b""), 256))))
