"""Jobs over the tables of a data folder: each takes (spark, data_dir) and returns a DataFrame.

Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import byte_bpe, importance, language_id, packing, page_text, passages, rule_ledger, site_quality
from orderlake.llm import token_store, vector_packing
from orderlake.llm.shingle_join import shingle_components
from orderlake.llm.word_tokens import encode_documents
from orderlake.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of every document to a token store and return, from the
    store, each document's place, length and checksum."""
    path = run_folder(spark, "token-store")
    documents = _table(spark, data_dir, "documents")
    token_store.write_token_store(documents, path, _vocabulary("word_bpe_49k.json"), end_id=2)
    return token_store.read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into sequences of at most 2048 ids; one row per piece."""
    documents = _table(spark, data_dir, "documents")
    tokens = encode_documents(documents, _vocabulary("word_bpe_49k.json"), end_id=1)
    return packing.pack_documents(tokens, n_documents=documents.count()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def byte_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with a byte-level vocabulary and decode the ids
    again; return each one's number of ids and digests of both."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_bytes(_table(spark, data_dir, "documents"), ranks, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that learned from three
    quarters of the labelled documents; ``held_out`` marks the last quarter."""
    documents = _table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit_languages(documents.where(~held_out))
    found = language_id.predict_languages(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def site_qualities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its writing and by its source's other documents."""
    return site_quality.score_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every quality rule on every document and apply the prose policy."""
    return rule_ledger.rule_ledger(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~rule_ledger.passes(rule_ledger.BASE)).alias("base_failed"),
        rule_ledger.passes(rule_ledger.PROSE).alias("kept"),
        "failed_bits",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    found = page_text.extract_text(_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every passage that repeats across the documents down to one copy."""
    found = passages.drop_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    cut = F.aggregate("cut_passages", F.lit(0).cast("long"), lambda n, p: n + p["length"])
    return found.select("doc_id", "text", "cut_passages", cut.alias("n_cut_chars"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share nine tenths of their three-word shingles."""
    return shingle_components(_table(spark, data_dir, "documents"), size=3, percent=90)


def vector_packed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into as few sequences of at most 1024 ids as it takes,
    cutting only those that are longer; one row per piece."""
    documents = _table(spark, data_dir, "documents")
    pieces = vector_packing.document_pieces(documents, _vocabulary("byte_bpe_50k.json"), end_id=2, window=1024)
    return vector_packing.pack_pieces(pieces, n_documents=documents.count(), window=1024).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def drawn_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh every document by how much its words are those of the benchmark and
    draw a tenth of those with 20 words or more."""
    documents, target = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return importance.draw_documents(documents, target, size=1, buckets=10_000, percent=10, least_words=20, seed=2024).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
