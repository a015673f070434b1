"""Spot signatures: what follows the common words of a text identifies it.

The commonest short words of a corpus, such as articles and prepositions, are
anchors. The chain of content words after an anchor, up to the next one, is a spot
signature. The set of a text's signatures is its fingerprint: notices and menus have
few anchors and hardly count, and an edit changes only the chains that it touches.
Word lists, number tables, rare languages and some scripts have hardly any of these
words. There other words become anchors too, over the whole text, so that none of it
is unread.
All of it runs on built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.session import materialize

#: An anchor where no corpus tells the common words: a regular expression, in lower case.
ANCHOR = r"\p{L}{1,3}"
#: Letters that a common word has at most.
LETTERS = 6
#: The anchors are the commonest words that together make up this share of all words,
COVERED = 1 / 3
#: and no more than so many.
ANCHORS = 500
#: Content words of a chain.
CHAIN = 2
#: With fewer anchors than one in so many words, every word is an anchor. With up
#: to twice as many, some words are, chosen by hash, so that near copies stay alike.
SPARSE = 8


def common_words(documents: DataFrame, text: str = "text") -> list[str]:
    """The words that serve as anchors in ``documents``, commonest first.

    Every word of every text is counted; of equally common ones, the first in the
    alphabet counts as the commoner. Two thirds of all words stay content, however
    small the corpus. Without any word the list is empty.
    """
    words = documents.select(F.explode(F.split(F.lower(text), r"[^\p{L}\p{N}]+")).alias("word")).where("word != ''")
    # All longer words are counted as one, null, so that few different words are shuffled.
    short = F.when(F.col("word").rlike(f"^\\p{{L}}{{1,{LETTERS}}}$"), F.col("word"))
    counts = materialize(words.groupBy(short.alias("word")).agg(F.count("*").alias("n")))
    left = COVERED * (counts.agg(F.sum("n")).first()[0] or 0)
    found = []
    for word, n in counts.where("word is not null").orderBy(F.desc("n"), "word").limit(ANCHORS).collect():
        left -= n
        if left < 0:
            break
        found.append(word)
    return found


def anchor_pattern(words: list[str]) -> str:
    """A regular expression for any of ``words``; for none, one that never matches.

    Words with the same beginning share it, so a text's word is read once and not
    compared with each of them."""
    ends: dict[str, list[str]] = {}
    for word in sorted(words):
        ends.setdefault(word[:1], []).append(word[1:])
    branches = [first + anchor_pattern(rest) if any(rest) else first for first, rest in ends.items()]
    return f"(?:{'|'.join(branches)})" if words else "(?!)"


def spot_signatures(text: Column, anchor: str = ANCHOR, chain: int = CHAIN) -> Column:
    """The distinct spot signatures of a text, as a sorted array<int> of hashes.

    The start of the text is an anchor too, and so are further words where the
    text has few anchors for its length. An anchor at the end is a signature by itself. A text without a word has one signature,
    that of its characters; null counts as the empty text.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    spots = F.split(words, f"(?= {anchor} )")
    heads = F.transform(spots, lambda s: F.substring_index(s, " ", chain + 2))
    followed = F.filter(heads, lambda s: F.instr(F.ltrim(s), " ") > 0)
    found = F.when(F.size(followed) > 0, followed).otherwise(F.array(text))
    hashes = F.transform(found, lambda s: F.hash(F.trim(s)))

    n_words = F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) - 1
    share = 2 - SPARSE * (F.size(spots) - 1) / n_words
    every = F.regexp_extract_all(words, F.lit(f"(?=((?: [^ ]++){{{chain + 1}}}))"), 1)
    others = F.transform(every, lambda s: F.hash(F.trim(s)))
    # An array of one binds the share, which would else be computed again for each hash.
    further = F.flatten(F.transform(F.array(share), lambda x: F.filter(others, lambda h: F.pmod(h, F.lit(1000)) < 1000 * x)))
    return F.array_sort(F.array_distinct(F.when(share > 0, F.concat(hashes, further)).otherwise(hashes)))


def length_class(signatures: Column, least: float) -> Column:
    """Sets whose classes differ by two or more cannot have a likeness of ``least``."""
    return F.floor(F.log(F.size(signatures).cast("double")) / F.lit(-math.log(least)))


def likeness(a: Column, b: Column, least: float = 0.05) -> Column:
    """The Jaccard similarity of two signature sets; 0 where it is under ``least``.

    Sets too unequal in length to reach ``least`` are told by their length class
    and never intersected.
    """
    shared = F.size(F.array_intersect(a, b))
    jaccard = shared / (F.size(a) + F.size(b) - shared)
    far = F.abs(length_class(a, least) - length_class(b, least)) > 1
    return F.when(far, F.lit(0.0)).otherwise(F.when(jaccard >= least, jaccard).otherwise(F.lit(0.0)))


def fingerprint_text(signatures: Column) -> Column:
    """A signature set as text: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(signatures, lambda h: F.lpad(F.right(F.hex(h.cast("long")), F.lit(8)), 8, "0")), "")


def fingerprint_documents(documents: DataFrame, anchors: list[str], **texts: str) -> DataFrame:
    """``documents`` with a column of spot signatures for each text column.

    ``anchors`` are the corpus' common words (:func:`common_words`); fingerprints made
    with different anchors can't be compared. ``texts`` maps new column names to text columns. Equal texts get equal
    signatures. Rows and other columns stay as they are.
    """
    anchor = anchor_pattern(anchors)
    return documents.withColumns({new: spot_signatures(F.col(text), anchor) for new, text in texts.items()})
