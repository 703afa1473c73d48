"""Join of similar documents by PartEnum signatures, for high similarities.

A document is the set of its distinct word shingles. Similar sets have similar sizes, which
bounds the number k of elements that only one of the two has. The sizes are cut into bands,
and for each band there is one k. The domain of elements is divided into parts, so many that
similar sets differ by one element at most in some part. That part is divided again, into
``PIECES``, of which all but one then agree. A signature is therefore made for every way to
leave out one piece of a part, and similar sets share at least one of them, always.

Documents with equal signatures are linked through hubs, see :mod:`.set_links`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.llm.set_links import linked_groups, shingles, spread_join
from sparkrisk.llm.words import mix
from sparkrisk.session import checkpoint_root, new_run_dir, share_package

PIECES = 3
#: Ratio of the largest to the smallest size of a band. Wider bands mean more parts, narrower
#: ones more sets that lie within reach of the next band.
BAND = 1.4


def bands(largest: int) -> np.ndarray:
    """The smallest size of each band, up to one that starts above ``largest``."""
    out = [1]
    while out[-1] <= largest:
        out.append(int(out[-1] * BAND) + 1)
    return np.array(out)


def signatures(items: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set of 64-bit hashes. Two different sets with at least ``percent``
    hundredths of their union in common share one or more."""
    n = len(items)
    reach = n * 100 // percent
    edges = bands(reach)
    own = int(np.searchsorted(edges, n, side="right")) - 1
    found = []
    for band in range(own, int(np.searchsorted(edges, reach, side="right"))):
        # |A - B| + |B - A| <= (1 - s) / (1 + s) * (|A| + |B|)
        top = int(edges[band] * BAND)
        k = 2 * top * (100 - percent) // (100 + percent)
        if k == 0:
            continue  # Only equal sets are similar.
        parts = k // 2 + 1
        places = mix(items + np.uint64(band)) % np.uint64(parts * PIECES)
        sums = np.zeros(parts * PIECES, dtype=np.uint64)
        np.add.at(sums, places.astype(np.int64), mix(items ^ np.uint64(0x5DEECE66D)))
        sums = sums.reshape(parts, PIECES)
        kept = mix(sums + np.arange(1, PIECES + 1, dtype=np.uint64))
        without = kept.sum(axis=1, keepdims=True, dtype=np.uint64) - kept
        names = np.arange(parts * PIECES, dtype=np.uint64).reshape(parts, PIECES) + np.uint64(band << 40)
        found.append(mix(without ^ mix(names)).ravel())
    return np.concatenate(found) if found else np.empty(0, dtype=np.uint64)


def _signed(width: int, percent: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[bytes, int] = {}
        for rows in batches:
            out = []
            for text in rows["text"]:
                items = shingles(text, width, known)
                out.append((len(items), xxhash.xxh3_128_hexdigest(items.tobytes()) if len(items) else None,
                            signatures(items, percent).view(np.int64) if len(items) else []))
            yield pd.DataFrame(out, columns=["n", "same", "signatures"]).assign(id=rows["id"].to_numpy())
    return run


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                      percent: int = 80) -> DataFrame:
    """``key``, n_shingles and component_id for every row of ``docs``.

    Two documents are linked if their sets have at least ``percent`` hundredths of their
    union in common; component_id is the smallest key that links lead to. Keys are unique
    integers. A document without words, null texts included, is linked with nothing.
    """
    spark = docs.sparkSession
    share_package(spark)
    checkpoint_root(spark)
    folder = new_run_dir(spark, "similar-documents")

    def written(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    signed = written("signed", texts.mapInPandas(_signed(width, percent), "n long, same string, signatures array<long>, id long"))
    # Documents with equal sets are one; only the first of them goes on.
    firsts = signed.where("n > 0").groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("copies")) \
        .where("copies > 1").select("same", "first")
    rows = spread_join(signed, firsts, "same", "left").withColumn("first", F.coalesce("first", "id"))
    distinct = rows.where("n > 0 and first = id")
    groups = linked_groups(distinct.select("id", "n"), distinct.select("id", F.explode("signatures").alias("bucket")),
                           texts, width, percent, written)
    return spread_join(rows, groups.withColumnRenamed("node", "first"), "first", "left") \
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that have nine tenths of their shingles of three words in common."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), width=3, percent=90)
