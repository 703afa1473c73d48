"""Near-duplicate documents by HyperMinHash sketches, confirmed on full sets.

A document is the set of its distinct word shingles. Its sketch has ``REGISTERS``
registers; each keeps the smallest of its own hashes over the set in 16 bits, as the
number of leading zeros and the ten bits that follow. Bands of registers name
buckets, and documents that share one are candidates.

Documents with equal sets are one from the start. The others are linked through the hubs
of their buckets, see :mod:`.set_links`. Pairs with a hub pass an estimate from their
sketches, corrected for accidental agreement, and then the exact test on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.llm.set_links import linked_groups, shingles
from sparkrisk.llm.words import mix, word_hashes
from sparkrisk.session import checkpoint_root, new_run_dir, share_package, small_batches

REGISTERS = 128
#: Registers in a band. Of pairs at a similarity of 0.8, 5 in 10^8 share no band.
BAND = 4
#: Standard errors by which an estimate may fall short before a pair is dropped.
SLACK = 5

_STEPS = np.arange(1, 2 * REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_FACTORS, _SHIFTS = np.split(mix(_STEPS), 2)
_FACTORS = _FACTORS | np.uint64(1)


def sketch(items: np.ndarray) -> bytes:
    """The registers of a set of 64-bit hashes, two bytes each."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for i in range(0, len(items), 1024):
        least = np.minimum(least, (items[i:i + 1024, None] * _FACTORS + _SHIFTS).min(axis=0))
    # A double holds the position of the leading bit, then the bits behind it.
    bits = np.maximum(least, np.uint64(1)).astype(np.float64).view(np.uint64) >> np.uint64(42)
    return (bits - np.uint64(1023 << 10)).astype(np.uint16).tobytes()


def estimate(left: Column, right: Column, n_left: Column, n_right: Column) -> Column:
    """Jaccard similarity by two sketches and set sizes. Registers of different
    minima agree with a probability of about 0.72 nm / (n + m)^2 / 2^10, the chance
    that both fall into one cell of the ten bits kept."""

    @F.pandas_udf("double")
    def agree(a: pd.Series, b: pd.Series) -> pd.Series:
        if a.empty:
            return pd.Series([], dtype="float64")
        x, y = (np.frombuffer(b"".join(s), dtype=np.uint16).reshape(-1, REGISTERS) for s in (a, b))
        return pd.Series((x == y).mean(axis=1))

    chance = 0.72 * n_left * n_right / ((n_left + n_right) * (n_left + n_right)) / 1024
    return (agree(left, right) - chance) / (1 - chance)


def _sketches(width: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = word_hashes()
        for rows in batches:
            out = []
            for text in rows["text"]:
                items = shingles(text, width, known)
                out.append((len(items), xxhash.xxh3_128_hexdigest(items.tobytes()) if len(items) else None,
                            sketch(items) if len(items) else None))
            yield pd.DataFrame(out, columns=["n", "same", "registers"]).assign(id=rows["id"].to_numpy())
    return run


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """``key``, n_shingles and component_id for every row of ``docs``.

    Two documents are linked if their sets have at least ``percent`` hundredths of
    their union in common; component_id is the smallest key that links lead to. Keys
    are unique integers. A document without words, null texts included, is linked
    with nothing.
    """
    spark = docs.sparkSession
    share_package(spark)
    checkpoint_root(spark)
    folder = new_run_dir(spark, "near-duplicates")

    def written(name: str, df: DataFrame) -> DataFrame:
        with small_batches(spark):
            df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    sketches = written("sketches", texts.mapInPandas(
        _sketches(width), "n long, same string, registers binary, id long"))
    classes = sketches.where("n > 0").groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    distinct = sketches.join(classes.where("copies > 1").select("same", F.col("id").alias("first")), "same", "left") \
        .where("n > 0 and (first is null or first = id)").select("id", "n", "registers")

    buckets = distinct.select("id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)),
        lambda i: F.xxhash64(i, F.substring("registers", 2 * BAND * i + 1, F.lit(2 * BAND))))).alias("bucket"))
    least = percent / 100 - SLACK * (percent / 100 * (1 - percent / 100) / REGISTERS) ** 0.5
    likely = estimate(F.col("registers_a"), F.col("registers_b"), F.col("n_a"), F.col("n_b")) >= least
    groups = linked_groups(distinct, buckets, texts, width, percent, written, likely)

    return sketches.join(classes.where("copies > 1").select("same", F.col("id").alias("first")), "same", "left") \
        .withColumn("first", F.coalesce("first", "id")) \
        .join(groups.withColumnRenamed("node", "first"), "first", "left") \
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                F.coalesce("component", "first").alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents on shingles of four words; the first
    document of each is to be kept."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=4) \
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
