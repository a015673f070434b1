"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is written
as Parquet and read again as the next stage's ``docs``. All stages but the last
return the columns of ``documents``. A null text is an empty one throughout, and
an empty table passes through every stage. From the quality stage on, doc_id tells
documents apart: rows without one go there, and of rows that share one the near
duplicate stage keeps one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.language_id import UNKNOWN, fit_languages, judge_documents, least_fits
from orderlake.llm.packing import pack_documents
from orderlake.llm.passages import drop_repeated_passages
from orderlake.llm.shingle_join import shingle_components
from orderlake.llm.site_quality import score_quality
from orderlake.llm.word_tokens import encode_documents
from orderlake.session import run_folder

#: A text whose best language has a lower posterior could as well be in another.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents written in a language that the labelled ones teach."""
    found = judge_documents(docs, fit_languages(docs))
    fits = F.lit(True)
    for lang, least in least_fits(docs).items():
        fits &= (F.col("lang_pred") != lang) | (F.col("fit") >= least)
    known = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE) & fits)
    return known.select("document.*")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents whose writing and site speak for them."""
    scores = score_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.join(scores.where("kept").select("doc_id").distinct(), "doc_id", "left_semi")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each group of near copies."""
    groups = shingle_components(docs)
    firsts = groups.where("component_id = doc_id").select("doc_id").distinct()
    return docs.join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that repeat across documents down to one copy; a document of
    which nothing is left goes."""
    found = drop_repeated_passages(docs)
    left = found.where((F.size("cut_passages") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences of 2048 ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(encode_documents(docs, tokenizer, end_id=1), n_documents=docs.count())


STAGES = [
    ("language identification", known_language),
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir`` and return the packed pieces."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
