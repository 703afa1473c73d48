"""Box-plot statistics, outlier listing and IQR capping for numeric features.

Features are processed in long form (feature, value), so one aggregation
serves any number of columns. Exact quartiles come from ``exact_quantiles``, which
bounds the values that a task holds; the approximate variant uses
``percentile_approx`` (a bounded-size sketch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .quantiles import exact_quantiles

BOX_FEATURES = ["CNT_CHILDREN", "AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS", "AGE", "DAYS_EMPLOYED"]
IQR_K = 1.5


def to_long(df: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    """(keep..., feature, value) with value as double; null values dropped."""
    entries = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in features)
    keep = keep or []
    return (df.selectExpr(*[f"`{k}`" for k in keep],
                          f"stack({len(features)}, {entries}) AS (feature, value)")
            .where(F.col("value").isNotNull()))


def _fences_from(quartiles: DataFrame, k: float) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumn("lower_fence", F.col("q1") - k * iqr) \
                    .withColumn("upper_fence", F.col("q3") + k * iqr)


def quartiles(df: DataFrame, features: list[str] = BOX_FEATURES,
              approx_accuracy: int | None = None) -> DataFrame:
    """n_values, q1, median, q3 per feature (exact unless ``approx_accuracy``)."""
    long = to_long(df, features)
    shares = [0.25, 0.5, 0.75]
    if approx_accuracy:
        found = long.groupBy("feature").agg(
            F.count(F.lit(1)).alias("n_values"),
            F.percentile_approx("value", shares, approx_accuracy).alias("q"))
    else:
        found = exact_quantiles(long, shares)
    return found.select("feature", "n_values", F.col("q")[0].alias("q1"),
                        F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))


def box_stats(df: DataFrame, features: list[str] = BOX_FEATURES, k: float = IQR_K,
              approx_accuracy: int | None = None) -> DataFrame:
    """Quartiles, fences, whiskers and outlier count per feature."""
    fences = _fences_from(quartiles(df, features, approx_accuracy), k)
    long = to_long(df, features)
    # One row per feature: a broadcast whose size is bounded by the feature list.
    joined = long.join(F.broadcast(fences.select("feature", "lower_fence", "upper_fence")),
                       "feature")
    inside = (F.col("value") >= F.col("lower_fence")) & (F.col("value") <= F.col("upper_fence"))
    extremes = joined.groupBy("feature").agg(
        F.min(F.when(inside, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("value"))).alias("upper_whisker"),
        F.sum(F.when(inside, 0).otherwise(1)).cast("long").alias("n_outliers"))
    return fences.join(extremes, "feature").select(
        "feature", F.col("n_values").cast("long").alias("n_values"), "q1", "median", "q3",
        "lower_fence", "upper_fence", "lower_whisker", "upper_whisker", "n_outliers")


def outlier_rows(df: DataFrame, features: list[str] = BOX_FEATURES, k: float = IQR_K,
                 id_col: str = "ID") -> DataFrame:
    """Every (row, feature) value outside its fences, with side 'low' or 'high'."""
    fences = _fences_from(quartiles(df, features), k).select("feature", "lower_fence",
                                                             "upper_fence")
    long = to_long(df, features, keep=[id_col])
    joined = long.join(F.broadcast(fences), "feature")
    side = (F.when(F.col("value") < F.col("lower_fence"), "low")
            .when(F.col("value") > F.col("upper_fence"), "high"))
    return (joined.withColumn("side", side).where(F.col("side").isNotNull())
            .select(id_col, "feature", "value", "lower_fence", "upper_fence", "side"))


class IqrCapper:
    """Fitted fences per feature; ``transform`` clips values into them.

    The fences are a handful of numbers (two per feature), so they are held on
    the driver and applied as literals, like any fitted model parameter.
    """

    def __init__(self, fences: dict[str, tuple[float, float]]):
        self.fences = fences

    @classmethod
    def fit(cls, df: DataFrame, features: list[str] = BOX_FEATURES, k: float = IQR_K,
            approx_accuracy: int | None = None) -> "IqrCapper":
        rows = _fences_from(quartiles(df, features, approx_accuracy), k).select(
            "feature", "lower_fence", "upper_fence").collect()
        return cls({r["feature"]: (r["lower_fence"], r["upper_fence"]) for r in rows})

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        cols = [F.col(c) for c in (keep or [])]
        for feature, (lo, hi) in self.fences.items():
            v = F.col(feature).cast("double")
            cols.append(F.when(v < lo, F.lit(lo)).when(v > hi, F.lit(hi)).otherwise(v)
                        .alias(feature))
        return df.select(*cols)


def iqr_cap(df: DataFrame, features: list[str] = BOX_FEATURES, k: float = IQR_K,
            id_col: str = "ID") -> DataFrame:
    """ID and each feature as double, clipped to its 1.5 IQR fences."""
    capper = IqrCapper.fit(df, features, k)
    missing = [f for f in features if f not in capper.fences]
    capper.fences.update({f: (float("-inf"), float("inf")) for f in missing})
    return capper.transform(df, keep=[id_col]).select(id_col, *features)
