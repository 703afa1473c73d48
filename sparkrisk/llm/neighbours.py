"""Nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (three rounds of random signs and a Hadamard transform) turns a
vector, and the signed axis nearest to it is its bucket in a table. A search looks into
the buckets of the axes nearest to its query, in every table, and scores what lies there
exactly.

How many buckets a search probes is set by measuring: for a bounded sample of queries
the true neighbours are found among all rows, and the smallest number of probes is taken
that would have met the wanted share of them. With all buckets probed the search is
exhaustive, so that the share can always be met.

Equal vectors are searched for, and found, as one. Large buckets are split into blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrisk.session import checkpoint_root, share_package

TABLES = 6
#: Vectors that one task scores at a time.
BLOCK = 4096
#: Queries that the number of probes is measured on, at most (on average).
MEASURED = 200
#: Wanted share of the true neighbours, above what is asked of the search.
RECALL = 0.96


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """The pseudo-rotation of ``table`` for rows padded to a power of two."""
    size = 1 << max(1, (x.shape[1] - 1).bit_length())
    y = np.zeros((len(x), size))
    y[:, :x.shape[1]] = x
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for s in signs:
        y *= s
        half = 1
        while half < size:
            y = y.reshape(len(x), -1, 2, half)
            y = np.stack([y[:, :, 0] + y[:, :, 1], y[:, :, 0] - y[:, :, 1]], axis=2)
            half *= 2
        y = y.reshape(len(x), size) / np.sqrt(size)
    return y


def axes(x: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each row, nearest first."""
    y = rotate(x, table)
    both = np.concatenate([y, -y], axis=1)
    if probes == 1:
        return both.argmax(axis=1)[:, None]
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _unpack(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)


def _pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Valid vectors as the bytes of doubles; zeros of either sign are one."""
    for rows in batches:
        kept = []
        for i, v in zip(rows["id"], rows["v"], strict=True):
            x = np.array([] if v is None else v, dtype=np.float64) + 0.0
            if x.size and np.isfinite(x).all() and x.any():
                kept.append((i, x.tobytes()))
        yield pd.DataFrame(kept, columns=["id", "v"])


def best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Row of the query, id and score of the ``count`` largest inner products of every
    query, by score and then id. Ids belong to the rows of ``vectors``."""
    out = []
    for first in range(0, len(queries), 256):
        q = queries[first:first + 256]
        rough = q @ vectors.T
        if len(vectors) > count:
            # The products of a matrix may differ in their last bits between equal rows.
            slack = 1e-13 * np.linalg.norm(q, axis=1) * np.linalg.norm(vectors, axis=1).max() * q.shape[1]
            least = np.partition(rough, -count, axis=1)[:, -count] - slack
            rows, found = np.nonzero(rough >= least[:, None])
        else:
            rows, found = np.divmod(np.arange(rough.size), len(vectors))
        scores = (q[rows] * vectors[found]).sum(axis=1)
        order = np.lexsort((ids[found], -scores, rows))
        rows, found, scores = rows[order], found[order], scores[order]
        rank = np.arange(len(rows)) - np.searchsorted(rows, rows)
        keep = rank < count
        out.append((rows[keep] + first, ids[found[keep]], scores[keep]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20, key: str = "vec_id",
            vector: str = "embedding", recall: float = RECALL) -> DataFrame:
    """query_id, rank, ``key`` and score of the ``count`` nearest rows of ``vectors``
    for every row of ``queries``, a part of them. Nearness is the inner product, ties
    go to the smaller key, and a row is no neighbour of itself.

    Keys are unique integers. Vectors that are null, zero or hold null or non-finite
    components take no part. All others have the same length.
    """
    spark = vectors.sparkSession
    share_package(spark)
    checkpoint_root(spark)
    wanted = count + 1  # a query finds itself as well

    def packed(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("v")) \
            .mapInPandas(_pack, "id long, v binary")

    # Of equal vectors, only the first `wanted` can be among the nearest; they are
    # found in two steps, so that no task meets all rows of a frequent vector.
    rows = packed(vectors)
    for part in ([F.pmod(F.xxhash64("id"), F.lit(64))], []):
        order = Window.partitionBy("v", *part).orderBy("id")
        rows = rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= wanted).drop("place")
    classes = rows.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")) \
        .withColumn("id", F.col("ids")[0]).checkpoint()
    asked = packed(queries).join(classes.select("v", F.col("id").alias("class")), "v") \
        .select("id", "class").checkpoint()
    searched = classes.join(asked.select(F.col("class").alias("id")).distinct(), "id").select("id", "v")
    total = classes.count()
    if not total:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")

    def search(data: DataFrame, sought: DataFrame) -> DataFrame:
        """The best of every block; both tables have a bucket and a block."""
        def score(_, found: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
            if found.empty or asking.empty:
                return pd.DataFrame({"class": [], "id": [], "score": []})
            q, i, s = best(_unpack(asking["q"]), _unpack(found["v"]), found["id"].to_numpy(), wanted)
            return pd.DataFrame({"class": asking["class"].to_numpy()[q], "id": i, "score": s})
        asking = sought.select(F.col("id").alias("class"), F.col("v").alias("q"), F.col("bucket").alias("in_bucket"),
                               F.col("block").alias("in_block"))
        return data.groupBy("bucket", "block").cogroup(asking.groupBy("in_bucket", "in_block")) \
            .applyInPandas(score, "class long, id long, score double")

    blocks = -(-total // BLOCK)
    everywhere = classes.select("id", "v", F.lit(0).alias("bucket"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))

    def exhaustive(sought: DataFrame) -> DataFrame:
        return search(everywhere, sought.select("id", "v", F.lit(0).alias("bucket"), F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")))

    def top(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("class").orderBy(F.desc("score"), "id")
        return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= wanted)

    # Ranks of the buckets of true neighbours in the order of probing.
    share = MEASURED / max(1, searched.count())
    sample = searched.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < share * 1_000_000)
    truth = top(exhaustive(sample)).where("class != id").join(classes.select("id", "v"), "id") \
        .join(sample.select(F.col("id").alias("class"), F.col("v").alias("q")), "class").select("q", "v").toPandas()
    probes = 1
    if len(truth):
        q, v = _unpack(truth["q"]), _unpack(truth["v"])
        ranks = [(axes(q, t, 4 * q.shape[1]) == axes(v, t, 1)).argmax(axis=1) for t in range(TABLES)]
        probes = int(np.quantile(np.min(ranks, axis=0), recall, method="higher")) + 1

    def buckets(number: int):
        def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for rows in batches:
                if len(rows):
                    x = _unpack(rows["v"])
                    for t in range(TABLES):
                        near = axes(x, t, number)
                        yield pd.DataFrame({"id": np.repeat(rows["id"].to_numpy(), near.shape[1]),
                                            "v": np.repeat(rows["v"].to_numpy(), near.shape[1]),
                                            "bucket": near.ravel() * TABLES + t})
        return run

    schema = "id long, v binary, bucket long"
    data = classes.select("id", "v").mapInPandas(buckets(1), schema)
    sizes = data.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).checkpoint()
    data = data.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    sought = searched.mapInPandas(buckets(probes), schema).join(sizes, "bucket") \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    found = top(search(data, sought).distinct()).checkpoint()
    # Searches that met too few vectors look at all of them.
    short = searched.join(found.groupBy(F.col("class").alias("id")).agg(F.count("*").alias("n"))
                          .where(F.col("n") >= min(wanted, total)), "id", "left_anti")
    if not short.isEmpty():
        found = found.join(short.select(F.col("id").alias("class")), "class", "left_anti").union(top(exhaustive(short)))

    # Back from classes of equal vectors to their rows.
    hits = found.join(classes.select("id", "ids"), "id").select("class", "score", F.explode("ids").alias("id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return asked.withColumnRenamed("id", "query_id").join(top(hits), "class").where("id != query_id") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count) \
        .select("query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by id."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
