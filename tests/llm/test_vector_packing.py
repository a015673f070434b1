"""Packing under several limits: every id once, no limit broken, few bins."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm.vector_packing import OpenBins, document_pieces, pack_pieces

ODD = [None, "", " ", "a  b   c \n x", "it's 10% <b>", "\x1f ", "w\0 a b", "  lead", "a　 b", "<|endoftext|> x", "w " * 700, "É漢字 " * 99]


def _plain_choice(room: dict, piece: tuple, limits: tuple, weights: tuple, by_dot: bool) -> int | None:
    def worth(left: tuple) -> float:
        parts = [(w / m) ** 2 * (-p * r if by_dot else (r - p) ** 2) for w, m, p, r in zip(weights, limits, piece, left, strict=True)]
        return sum(parts)

    fits = [b for b, left in room.items() if all(r >= p for p, r in zip(piece, left, strict=True))]
    return min(worth(room[b]) for b in fits) if fits else None


@pytest.mark.parametrize("by_dot", [False, True])
def test_each_piece_takes_the_best_bin(by_dot):
    pick, limits, weights = random.Random(3), (50, 4, 900), (1.0, 0.5, 0.7)
    bins, room = OpenBins(limits, weights, by_dot), {}
    for _ in range(300):
        n = pick.randrange(1, 31)
        piece = (n, 1, n * n)
        best = _plain_choice(room, piece, limits, weights, by_dot)
        number, offset = bins.place(piece)
        assert (number not in room) == (best is None)
        left = room.get(number, limits)
        if best is not None:
            assert _plain_choice({number: left}, piece, limits, weights, by_dot) == pytest.approx(best)
        assert offset == limits[0] - left[0]
        room[number] = tuple(r - p for r, p in zip(left, piece, strict=True))
        assert min(room[number]) >= 0
    with pytest.raises(ValueError, match="no bin"):
        bins.place((31, 1, 961))


def test_packed_documents_keep_every_id_and_limit(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)], "doc_id long, text string, length string")
    pieces = document_pieces(docs, path, end_id=2, window=64)
    rows = pack_pieces(pieces, len(ODD), 64, most_documents=3).collect()
    for doc, text in enumerate(ODD):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["piece"])
        assert np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist() == want
        assert [r["piece"] for r in own] == list(range(-(-len(want) // 64)))
        assert [r["start"] for r in own] == np.cumsum([0, *[r["length"] for r in own]])[:-1].tolist()
        assert all(r["length"] == 64 for r in own[1:])
    for number in {r["sequence_id"] for r in rows}:
        own = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == number)
        ends = np.cumsum([0, *[n for _, n in own]])
        assert [o for o, _ in own] == ends[:-1].tolist() and ends[-1] <= 64 and len(own) <= 3
    none = docs.where(F.lit(False))
    assert pack_pieces(document_pieces(none, path, 2, 64), 0, 64).collect() == []
