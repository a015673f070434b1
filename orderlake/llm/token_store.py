"""A token store of bit-plane shuffled, compressed id blocks.

The ids of a corpus lie end to end in ascending document order. A row of the
store (a Parquet file set, so that any store Spark writes to can hold it) is a
run of whole documents: their ids are cut into blocks of a fixed size, each
block is transposed into planes (all lowest bytes, then the next ones, or
single bits), and each plane is compressed with zstandard, since the high planes
of small ids hardly vary. The row's chunk index gives the size of every
compressed plane, so one block can be read without the others.

Layout of a store at ``path``:

* ``blocks``: shard, run, first (ids of the shard before the run), doc_ids,
  doc_lengths, n_ids, block_ids (ids a block), planes (planes a block),
  plane_sizes (bytes, block by block, low plane first), data.
* ``shards``: shard, first (ids of the corpus before the shard).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.word_tokens import encode_documents, id_count

BLOCK_IDS = 65_536
RUN_IDS = 1_048_576

_ROW = pa.schema(
    [
        ("shard", pa.int32()),
        ("run", pa.int32()),
        ("first", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())),
        ("n_ids", pa.int64()),
        ("block_ids", pa.int32()),
        ("planes", pa.int32()),
        ("plane_sizes", pa.list_(pa.int32())),
        ("data", pa.binary()),
    ]
)
_ROW_DDL = (
    "shard int, run int, first long, doc_ids array<long>, doc_lengths array<long>, n_ids long, "
    "block_ids int, planes int, plane_sizes array<int>, data binary"
)


def to_planes(ids: np.ndarray, bits: bool) -> list[bytes]:
    """The four byte planes or 32 bit planes of 32-bit ids, lowest first."""
    by_byte = np.ascontiguousarray(ids.astype("<u4", copy=False)).view(np.uint8).reshape(-1, 4).T
    if not bits:
        return [p.tobytes() for p in by_byte]
    return [np.packbits((p >> b) & 1).tobytes() for p in by_byte for b in range(8)]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of which ``to_planes`` made ``planes``."""
    if len(planes) == 4:
        rows = [np.frombuffer(p, np.uint8) for p in planes]
    else:
        one = [np.unpackbits(np.frombuffer(p, np.uint8), count=n_ids) for p in planes]
        rows = [sum(one[8 * k + b] << b for b in range(8)).astype(np.uint8) for k in range(4)]
    return np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").reshape(-1)


def pack_run(ids: bytes, block_ids: int, bits: bool) -> dict[str, Any]:
    """The blocks of one run and their chunk index."""
    import zstandard

    press = zstandard.ZstdCompressor(level=3)
    values = np.frombuffer(ids, "<u4")
    parts = [
        press.compress(p)
        for at in range(0, len(values), block_ids)
        for p in to_planes(values[at : at + block_ids], bits)
    ]
    return {
        "n_ids": len(values),
        "block_ids": block_ids,
        "planes": 32 if bits else 4,
        "plane_sizes": [len(p) for p in parts],
        "data": b"".join(parts),
    }


def read_block(row: dict[str, Any], block: int) -> np.ndarray:
    """The ids of one block of a row of the store, found by the chunk index."""
    import zstandard

    n, planes, sizes = row["n_ids"], row["planes"], row["plane_sizes"]
    at = sum(sizes[: block * planes])
    press, parts = zstandard.ZstdDecompressor(), []
    for size in sizes[block * planes : (block + 1) * planes]:
        parts.append(press.decompress(row["data"][at : at + size]))
        at += size
    return from_planes(parts, min(row["block_ids"], n - block * row["block_ids"]))


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
    bits: bool = False,
) -> None:
    """Encode all ``documents`` (doc_id, text) and write them to the new folder ``path``.

    Each text's ids are followed by ``end_id``; a null text is empty. Documents
    with equal ids are all kept, side by side; a null doc_id sorts first. An
    empty table gives an empty store. ``bits`` makes 32 bit planes instead of
    four byte planes: smaller for narrow vocabularies, slower to write.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        shard, run, first = TaskContext.get().partitionId(), 0, 0
        docs: list[int] = []
        ids: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            row = {"shard": shard, "run": run, "first": first, "doc_ids": docs}
            row |= {"doc_lengths": [len(x) // 4 for x in ids]} | pack_run(b"".join(ids), block_ids, bits)
            return pa.RecordBatch.from_pylist([row], schema=_ROW)

        for batch in batches:
            for doc, found in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                docs.append(doc)
                ids.append(found)
                held += len(found) // 4
                if held >= RUN_IDS:
                    yield close()
                    run, first, docs, ids, held = run + 1, first + held, [], [], 0
        if docs:
            yield close()

    spark = documents.sparkSession
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = encode_documents(ordered, tokenizer_path, end_id)
    blocks = encoded.mapInArrow(runs, _ROW_DDL)
    blocks.write.option("compression", "uncompressed").parquet(f"{path}/blocks")

    # One row for each partition of the write, whatever the size of the corpus.
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards, first = [], 0
    for shard, n in sorted(tuple(r) for r in sizes.collect()):
        shards.append((shard, first))
        first += n
    spark.createDataFrame(shards, "shard int, first long").coalesce(1).write.parquet(f"{path}/shards")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before
    it), n_tokens, and ids as little-endian unsigned 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                n_blocks = -(-row["n_ids"] // row["block_ids"])
                ids = np.concatenate([read_block(row, b) for b in range(n_blocks)])
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                found = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(found), pa.int32()),
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(starts + row["first"], pa.int64()),
                        pa.array(found, pa.binary()),
                    ],
                    names=["shard", "doc_id", "at", "ids"],
                )

    found = spark.read.parquet(f"{path}/blocks").mapInArrow(
        documents, "shard int, doc_id long, at long, ids binary"
    )
    # The table of shards has one small row for each partition of the write.
    shards = F.broadcast(spark.read.parquet(f"{path}/shards"))
    return found.join(shards, "shard").select(
        "doc_id", (F.col("first") + F.col("at")).alias("start"), id_count(F.col("ids")).alias("n_tokens"), "ids"
    )
