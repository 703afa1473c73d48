"""Exact quantiles of columns with any number of distinct values.

``percentile`` keeps every distinct value of a group in the memory of one task. Here a
wanted rank is enclosed by two values from a sketch of bounded size, and counting tells
where the rank lies between them. Each round leaves about a 300th of the rows, until few
enough are left to be sorted in one task, or only one value is.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Values that one task may sort.
ROWS = 1_000_000
#: Steps of the sketch between the lowest and the highest value; its error is a tenth of a step.
STEPS = 1000
BRACKET = "feature string, rank long, low double, high double, below long, inside long"


def _narrow(values: DataFrame, brackets: list[tuple]) -> list[tuple]:
    """Brackets of the same ranks, from two passes over ``values``: each holds a single value or fewer rows."""
    spark = values.sparkSession

    def inside(rows: list[tuple]) -> DataFrame:
        return values.join(F.broadcast(spark.createDataFrame(rows, BRACKET)), "feature") \
            .where("value between low and high")

    steps = F.array(*(F.lit(i / STEPS) for i in range(STEPS + 1)))
    sketch = {(r["feature"], r["rank"]): r["cuts"] for r in inside(brackets).groupBy("feature", "rank")
              .agg(F.percentile_approx("value", steps, 10 * STEPS).alias("cuts")).collect()}
    cuts = []
    for feature, rank, _, _, below, n in brackets:
        at, found = (rank - below) * STEPS // n, sketch[feature, rank]
        cuts.append((feature, rank, found[max(0, at - 1)], found[min(STEPS, at + 2)]))
    parts = inside(brackets).join(F.broadcast(spark.createDataFrame(cuts, "feature string, rank long, first double, last double")),
                                  ["feature", "rank"]) \
        .withColumn("part", F.expr("""case when value < first then 0 when value = first then 1
                                           when value < last then 2 when value = last then 3 else 4 end""")) \
        .groupBy("feature", "rank", "below", "part") \
        .agg(F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("n")).collect()
    narrowed, before = [], {}
    for r in sorted(parts, key=lambda r: (r["feature"], r["rank"], r["part"])):
        key = r["feature"], r["rank"]
        start = before.get(key, r["below"])
        before[key] = start + r["n"]
        if start <= r["rank"] < before[key]:
            narrowed.append((*key, r["low"], r["high"], start, r["n"]))
    return narrowed


def _at_ranks(values: DataFrame, ranks: list[tuple[str, int, int]], rows: int) -> dict[tuple[str, int], float]:
    """The value at each (feature, rank, number of values), by feature and rank; ranks count from 0."""
    known, brackets = {}, [(f, rank, -math.inf, math.nan, 0, n) for f, rank, n in ranks]  # NaN sorts last
    while brackets := [b for b in brackets if b[:2] not in known]:
        wide = [b for b in brackets if b[5] > rows]
        few = [b for b in brackets if b[5] <= rows]
        if few:
            table = values.sparkSession.createDataFrame(few, BRACKET)
            found = values.join(F.broadcast(table), "feature").where("value between low and high") \
                .groupBy("feature", "rank", "below").agg(F.sort_array(F.collect_list("value")).alias("sorted")) \
                .select("feature", "rank", F.expr("sorted[int(rank - below)]").alias("value")).collect()
            known |= {(r["feature"], r["rank"]): r["value"] for r in found}
        brackets = _narrow(values, wide) if wide else []
        known |= {b[:2]: b[2] for b in brackets if b[2] == b[3] or math.isnan(b[2])}
    return known


def exact_quantiles(values: DataFrame, shares: list[float], rows: int = ROWS) -> DataFrame:
    """(feature, n_values, q) of a table (feature, value) of doubles: the number of values that are not null and an
    array of their quantiles, interpolated as ``percentile`` does. No task holds more than ``rows`` values.

    A feature without values has no row. Runs jobs at once, as what is read next depends on counts; ``values``
    must be the same each time it is computed."""
    values = values.select("feature", "value").where("value is not null")
    sizes = {r["feature"]: r["count"] for r in values.groupBy("feature").count().collect()}
    small = [f for f, n in sizes.items() if n <= rows]
    out = values.where(F.col("feature").isin(small)).groupBy("feature").agg(
        F.count("*").alias("n_values"), F.percentile("value", F.array(*map(F.lit, shares))).alias("q"))
    large = {f: n for f, n in sizes.items() if n > rows}
    if not large:
        return out
    places = {(f, s): (n - 1) * s for f, n in large.items() for s in shares}
    ranks = sorted({(f, rank, large[f]) for (f, _), p in places.items() for rank in (math.floor(p), math.ceil(p))})
    at = _at_ranks(values, ranks, rows)

    def quantile(feature: str, share: float) -> float:
        place = places[feature, share]
        low, high = math.floor(place), math.ceil(place)
        first, last = at[feature, low], at[feature, high]
        return first if low == high or first == last else (high - place) * first + (place - low) * last

    return out.unionByName(values.sparkSession.createDataFrame(
        [(f, n, [quantile(f, s) for s in shares]) for f, n in large.items()], "feature string, n_values long, q array<double>"))
