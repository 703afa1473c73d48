"""Mix sources to target weights by entropy balancing.

Each source has a target number of words. Among all rates at which documents could be
taken, entropy balancing picks those that meet the targets and depart least from one
copy of everything. They have the form ``exp(lambda * size)``, with one ``lambda`` for
each source and no rate above ``MOST`` copies. The multipliers solve a convex dual
problem; Newton steps find them with one aggregation each, over the number of
documents by source and size. Rates are rounded into whole copies so that the words
taken stay on target.

Short documents change least under this tilt: where a source has to shrink, long ones
go first, and where it has to grow, they are repeated first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrisk.session import checkpoint_root

#: No document is taken more often, and no target exceeds its source as many times.
MOST = 3
#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Documents that are rounded together, on average.
ROUNDED = 200


def word_count(text: Column) -> Column:
    """Runs of characters other than space and the controls from tab to carriage
    return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """source, source_size, target and rank, from a table of source and size.

    Sources weigh ``weights`` in the order of their names, by code point with null
    last, and share the sum of all sizes. A target stops at ``MOST`` times its
    source; the excess goes to the others by weight. The windows run over one row for
    each source.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    filling = Window.orderBy("full", "rank")
    below = filling.rowsBetween(Window.unboundedPreceding, -1)
    above = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("rank") - 1) % len(weights) + 1).cast("int"))
    shares = sizes.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("rank", F.row_number().over(by_name)) \
        .withColumn("weight", weight) \
        .withColumn("full", MOST * F.col("source_size") / F.col("weight"))
    # With all sources below a level filled up, the others share the rest.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(MOST * F.col("source_size")).over(below), F.lit(0))) \
        / F.sum("weight").over(above)
    return shares.withColumn("level", level) \
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full"), F.struct("full", "rank", "level")))
                    .over(everything)["level"]) \
        .select("source", "source_size", "rank", F.when(F.col("full") <= F.col("level"), MOST * F.col("source_size").cast("double"))
                .otherwise(F.col("weight") * F.col("level")).alias("target"))


def _rate(multiplier: Column, relative: Column) -> Column:
    return F.least(F.exp(F.least(multiplier * relative, F.lit(2.0))), F.lit(float(MOST)))


def multipliers(sizes: DataFrame, targets: DataFrame, precision: float = 1e-6, steps: int = 40) -> DataFrame:
    """``targets`` with the multiplier ``tilt`` and the size ``unit`` that it refers
    to: documents are taken at the rate ``exp(tilt * size / unit)``, ``MOST`` at most.

    Newton steps that leave the interval known to hold a multiplier are replaced by
    its middle. Stops when every source is within ``precision`` of its target.
    """
    counts = sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")) \
        .join(targets.select(F.col("source").alias("name"), "rank"), F.col("source").eqNullSafe(F.col("name"))) \
        .select("rank", "size", "n").checkpoint()
    least = counts.groupBy("rank").agg(F.min("size").alias("least"),
                                       (F.sum(F.col("n") * F.col("size") * F.col("size").cast("decimal(20,0)")).cast("double")
                                        / F.sum(F.col("n") * F.col("size"))).alias("unit"))
    z = F.col("least") / F.col("unit")
    state = targets.where("target > 0").join(least, "rank").select(
        *targets.columns, "unit", F.lit(0.0).alias("tilt"), F.lit(None).cast("double").alias("miss"),
        F.least(F.log(F.col("target") / F.col("source_size")) / z, F.lit(0.0)).alias("low"),
        (F.log(F.lit(float(MOST))) / z).alias("high")).checkpoint()
    for _ in range(steps):
        rate, relative = _rate(F.col("tilt"), F.col("size") / F.col("unit")), F.col("size") / F.col("unit")
        words = F.col("n") * F.col("size") * rate
        # Decimals add up to the same in any order, so that reruns agree.
        sums = counts.join(state.select("rank", "tilt", "unit"), "rank").groupBy("rank").agg(*(
            F.sum(x.cast("decimal(38,9)")).cast("double").alias(name) for name, x in (
                ("taken", words), ("slope", F.when(rate < MOST, words * relative).otherwise(0.0)))))
        over = F.col("taken") > F.col("target")
        state = state.join(sums, "rank") \
            .withColumn("miss", F.abs(F.col("taken") / F.col("target") - 1)) \
            .withColumn("high", F.when(over, F.col("tilt")).otherwise(F.col("high"))) \
            .withColumn("low", F.when(over, F.col("low")).otherwise(F.col("tilt"))) \
            .withColumn("next", F.col("tilt") - (F.col("taken") - F.col("target")) / F.nullif("slope", F.lit(0.0))) \
            .withColumn("tilt", F.when(F.col("miss") <= precision, F.col("tilt"))
                        .when((F.col("next") > F.col("low")) & (F.col("next") < F.col("high")), F.col("next"))
                        .otherwise((F.col("low") + F.col("high")) / 2)) \
            .drop("taken", "slope", "next").checkpoint()
        if (state.agg(F.max("miss")).first()[0] or 0.0) <= precision:
            break
    return state.drop("miss", "low", "high")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Copies to take of every row of ``docs``: ``key``, source, size, source_size,
    target, rate and copies. Keys are unique.

    Documents without words keep one copy. Copies are rounded in groups of about
    ``ROUNDED`` documents of a source, from the longest to the shortest, each making up
    for what the ones before it left, so that a group misses its share by less than a
    short document. The same input gives the same copies.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")) \
        .checkpoint()
    targets = source_targets(sizes, weights).checkpoint()
    tilts = multipliers(sizes, targets).select("rank", "tilt", "unit")
    plan = targets.join(tilts, "rank", "left").withColumnRenamed("source", "name") \
        .join(sizes.groupBy(F.col("source").alias("name_")).agg(F.ceil(F.count("*") / ROUNDED).alias("groups")),
              F.col("name").eqNullSafe(F.col("name_"))).drop("name_")
    rated = sizes.join(plan, F.col("source").eqNullSafe(F.col("name"))).drop("name") \
        .withColumn("rate", F.when(F.col("size") == 0, 1.0)
                    .when(F.col("target") >= MOST * F.col("source_size"), float(MOST))
                    .otherwise(F.coalesce(_rate(F.col("tilt"), F.col("size") / F.col("unit")), F.lit(0.0))))

    def take(done: Column, doc: Column) -> Column:
        due = doc["rate"] * doc["size"] + done["due"]
        copies = F.when(doc["size"] == 0, 1).otherwise(
            F.greatest(F.lit(0), F.least(F.lit(MOST), F.round(due / doc["size"])))).cast("int")
        return F.struct((due - copies * doc["size"]).alias("due"),
                        F.concat(done["copies"], F.array(copies)).alias("copies"))

    start = F.struct(F.lit(0.0).alias("due"), F.expr("cast(array() as array<int>)").alias("copies"))
    return rated.groupBy("rank", F.pmod(F.xxhash64("key"), "groups").alias("group")) \
        .agg(F.first("source").alias("source"), F.first("source_size").alias("source_size"), F.first("target").alias("target"),
             F.sort_array(F.collect_list(F.struct("size", "key", "rate")), asc=False).alias("docs")) \
        .withColumn("copies", F.aggregate("docs", start, take)["copies"]) \
        .select("source", "source_size", "target", F.explode(F.arrays_zip("docs", "copies")).alias("d")) \
        .select(F.col("d.docs.key").alias(key), "source", F.col("d.docs.size").alias("size"), "source_size", "target",
                F.col("d.docs.rate").alias("rate"), F.col("d.copies").alias("copies"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
