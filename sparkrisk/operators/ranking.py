"""Exact ranks without a single-task window.

A window ``partitionBy(g).orderBy(v)`` puts every row of a group into one task.
When a group can be large (a class holding a third of all rows, a free-text
vocabulary that grows with the data) the ranks are built in two levels instead:

1. rows are split into ordered buckets (a bucket id monotone in the sort order),
2. per-bucket counts — a small table — give each bucket's offset by a window
   over the bucket totals,
3. a window inside each (group, bucket) numbers the rows locally.

rank = bucket offset + local row number. Results are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root


def rank_in_buckets(df: DataFrame, group: list[str], bucket: Column, order: list[Column],
                    name: str = "rank") -> DataFrame:
    """Zero-based row number within ``group`` in ``order``.

    ``bucket`` must be non-decreasing along ``order`` within a group. Returns
    ``df`` with an extra long column ``name``.
    """
    b = "__bucket"
    with_b = df.withColumn(b, bucket)
    totals = with_b.groupBy(*group, b).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*group).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, b, F.coalesce(F.sum("__n").over(before), F.lit(0))
                            .alias("__offset"))
    local = Window.partitionBy(*group, b).orderBy(*order)
    ranked = with_b.withColumn("__local", F.row_number().over(local) - 1)
    return (ranked.join(offsets, [*group, b], "inner")
            .withColumn(name, (F.col("__offset") + F.col("__local")).cast("long"))
            .drop(b, "__offset", "__local"))


def hash_bucket(h: Column, bits: int) -> Column:
    """Top ``bits`` bits of a 64-bit hash as an unsigned bucket id.

    Within one bucket the sign bit is fixed, so ordering by the signed hash
    agrees with the bucket order.
    """
    if bits <= 0:
        return F.lit(0)
    return F.shiftrightunsigned(h, 64 - bits).cast("int")


def bits_for(n_rows: int, rows_per_bucket: int = 1_000_000) -> int:
    """Bucket bits so that buckets hold about ``rows_per_bucket`` rows."""
    bits = 0
    while (n_rows >> bits) > rows_per_bucket and bits < 20:
        bits += 1
    return bits


def in_ranges(df: DataFrame, n: int, order: list[str], name: str) -> DataFrame:
    """``df`` with the number of the range of ``order`` that each row lies in.

    Ends in a checkpoint: a range partitioning cuts by a sample, and a plan that uses
    it twice may run it twice and cut at different places.
    """
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(n, *order).withColumn(name, F.spark_partition_id()).checkpoint()


def dense_rank_values(values: DataFrame, group: str, order: list[str],
                      partitions: int | None = None, name: str = "code") -> DataFrame:
    """Zero-based dense rank of distinct values within each group.

    ``values`` must already be distinct on ``[group, *order]``. Range
    partitioning over ``(group, *order)`` makes the partition id an ordered
    bucket, so large vocabularies are ranked across many tasks.
    """
    n = partitions or values.sparkSession.sparkContext.defaultParallelism
    return rank_in_buckets(in_ranges(values, n, [group, *order], "__range"), [group], F.col("__range"),
                           [F.col(c).asc_nulls_first() for c in order], name=name).drop("__range")


#: Rows that one task groups at once, on average.
ROWS_PER_TASK = 1_000_000


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over as many tasks as its number of ``rows`` needs, so that
    the memory of a task that groups by them stays level as tables grow."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK)), *keys)
