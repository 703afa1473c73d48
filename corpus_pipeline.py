"""Prepare a table of documents for language-model training.

``run`` sends the documents through ``STAGES`` in order. Each stage gets the documents
that the one before has written and returns those to go on with; all but the last keep
the columns. Columns that a stage does not know pass through, whatever their names.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.llm.byte_bpe import token_table
from sparkrisk.llm.language import UNKNOWN, identify_language, learn_languages
from sparkrisk.llm.mixing import mix_sources
from sparkrisk.llm.near_duplicates import near_duplicates
from sparkrisk.llm.personal_data import redacted
from sparkrisk.session import new_run_dir


def _changed(rows: DataFrame, docs: DataFrame, **values) -> DataFrame:
    """The column ``doc`` of ``rows`` as columns, with new ``values`` for some."""
    return rows.select(*(values.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns))


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; lang becomes the predicted
    one. Documents without a letter, null texts included, are rejected. Where no
    document has a language, all stay as they are."""
    trees = learn_languages(docs)
    if not trees.languages:
        return docs
    found = docs.select(F.struct("*").alias("doc"), identify_language(F.col("text"), trees).alias("found"))
    return _changed(found.where(F.col("found.lang") != UNKNOWN), docs, lang=F.col("found.lang"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The row of the smallest doc_id from each group of near duplicates. Rows are told
    apart by their place in the table, which must be a stored one, so that rows that repeat
    a doc_id stay if their texts differ; rows without a doc_id come last in a group."""
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("key"))
    groups = near_duplicates(rows.select("key", F.col("doc.text").alias("text")), "key")
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    kept = groups.join(rows.select("key", F.col("doc.doc_id").alias("doc_id")), "key") \
        .groupBy("component_id").agg(F.min_by("key", first).alias("key"))
    gone = groups.select("key").join(kept.select("key"), "key", "left_anti")
    return _changed(rows.join(gone, "key", "left_anti"), docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind."""
    rows = docs.select(F.struct("*").alias("doc"), redacted(F.col("text")).alias("text"))
    return _changed(rows, docs, text=F.col("text"), n_chars=F.length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it. Rows without a doc_id stay
    as they are."""
    copies = mix_sources(docs.where("doc_id is not null")).where("copies != 1") \
        .select(F.col("doc_id").alias("id"), "copies").dropDuplicates(["id"])
    rows = docs.select(F.struct("*").alias("doc")).join(copies, F.col("doc.doc_id") == F.col("id"), "left") \
        .select("doc", F.explode(F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1)))))
    return _changed(rows, docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, lang, source, tokens and n_tokens of every document, and whether the tokens
    decode to its text (``exact``); a null text counts as empty."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_table(docs, ranks, ["doc_id", "lang", "source"]) \
        .withColumn("n_tokens", F.size("tokens").cast("long"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", known_languages),
    ("near-duplicate removal", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mixing", mixed_sources),
    ("byte-level BPE", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of ``data_dir`` after all stages. Every stage writes its result to
    a new folder in the shared storage and the next one reads it from there, so that a
    lost executor costs no more than the stage at hand."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
