"""The text of web pages, found by deducing each site's page template.

The tokens of a page are its containers (``body``, ``div.story``, ``article``),
named by the containers around them, and the blocks of text in each container.
Tokens that occur equally often on each page of a site share an occurrence vector
and form an equivalence class. A class is valid if it has a container and covers
at least half of the site's pages; the valid classes are the site's template.
Its texts are fixed, and what a page has between them is the page's own text.
A value that many pages happen to have, such as a table cell "0", follows no
container from page to page, so its class has none and the value stays. So does a
fixed heading that names text of the page's own, such as "Ingredients" in recipes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.page_blocks import Block, digest, read_blocks
from orderlake.session import materialize

#: Distinct pages of a site that must share a text before it can be fixed.
LEAST_PAGES = 3
#: Templates of all sites up to this size are sent to every executor.
BROADCAST_BYTES = 32 << 20
#: Parts over which each site's pages are spread where the templates are larger.
SITE_PARTS = 64


def _own_text(blocks: list[Block], fixed: set[int]) -> list[str]:
    """The texts that are not fixed, and the labels that name one of them."""
    kept: list[str] = []
    after = None  # the next block, if it stays
    for block in reversed(blocks):
        if digest(block.path, block.text) not in fixed or after and after.number < block.until:
            kept.append(block.text)
            after = block
        else:
            after = None
    return kept[::-1]


def site_templates(pages: DataFrame) -> DataFrame:
    """site and fixed: the texts of the template of every site in ``pages`` (site, html).

    Pages with the same containers and texts count as one, and pages without text
    not at all. Fewer than ``LEAST_PAGES`` pages do not tell what is fixed.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sites, keys, tokens = [], [], []
            for site, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                blocks, opened = read_blocks(html)
                if not blocks:
                    continue
                found = [{"token": path, "is_text": False, "n": n} for path, n in opened.items()]
                texts = Counter(digest(b.path, b.text) for b in blocks)
                found += [{"token": t, "is_text": True, "n": n} for t, n in texts.items()]
                sites.append(site)
                keys.append(digest(0, str(sorted((t["token"], t["n"]) for t in found))))
                tokens.append(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(sites, pa.string()), pa.array(keys, pa.int64()), pa.array(tokens, token_type)], names=["site", "page", "tokens"]
            )

    token_type = pa.list_(pa.struct([("token", pa.int64()), ("is_text", pa.bool_()), ("n", pa.int32())]))
    found = pages.where("site is not null").select("site", "html").mapInArrow(
        read, "site string, page long, tokens array<struct<token: long, is_text: boolean, n: int>>"
    )
    tokens = materialize(
        found.dropDuplicates(["site", "page"]).select("site", "page", F.inline("tokens"))
        .groupBy("site", "token", "is_text")
        .agg(F.bit_xor(F.xxhash64("page", "n")).alias("vector"), F.count("*").alias("n_pages"))
        .where(F.col("n_pages") >= LEAST_PAGES)
    )
    # Every page has the token 0 once. Half of the pages can share no more tokens than two pages have.
    sites = tokens.where("token = 0 and not is_text").select("site", F.col("n_pages").alias("site_pages"))
    return (
        tokens.join(sites, "site").where("2 * n_pages >= site_pages")
        .groupBy("site", "vector")
        .agg(F.bool_or(~F.col("is_text")).alias("framed"), F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"))
        .where(F.col("framed") & (F.size("texts") > 0))
        .groupBy("site").agg(F.flatten(F.collect_list("texts")).alias("fixed"))
    )


def extract_text(pages: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """page_id, url and text of every page in ``pages`` (page_id, url, html).

    The text is that of all containers outside of menus and the like, without
    the fixed texts of the site's template. Blocks follow in page order with an
    empty line between them; character references are decoded and white space
    inside a block is one space. A null or empty page has the text ''. A page whose
    url names no host belongs to no site and has no template. Repeated rows stay;
    an empty table gives an empty one; other columns are left out.
    """
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/?#]+)", 1))
    rows = pages.select(
        F.col("page_id").cast("long"), "url", F.col("html").cast("string"), F.when(host != "", host).alias("site")
    )
    templates = materialize(site_templates(rows))
    size = templates.agg(F.sum(F.length("site") + 8 * F.size("fixed"))).first()[0] or 0
    if size <= broadcast_bytes:
        joined = rows.join(F.broadcast(templates), "site", "left")
    else:  # a large site's pages must not meet in one task
        parts = templates.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SITE_PARTS - 1))))
        spread = rows.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(SITE_PARTS)).cast("int"))
        joined = spread.join(parts, ["site", "part"], "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                "\n\n".join(_own_text(read_blocks(html)[0], set(fixed or ())))
                for html, fixed in zip(batch.column("html").to_pylist(), batch.column("fixed").to_pylist(), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
            )

    return joined.select("page_id", "url", "html", "fixed").mapInArrow(extract, "page_id long, url string, text string")
