"""Risk labelling: per-row monthly risk, per-ID risk score and level, and the
labelled application table with its summaries.

Scale notes: the per-ID score is a single ``groupBy`` whose partial (map-side)
aggregation collapses a hot account such as a pooled legacy ID to one row per
task before the shuffle, so the skewed key never lands whole on one reducer.
The score table is aggregated *before* it is joined to applications, so the
join sees at most one risk row per ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.risk import monthly_risk as monthly_risk_expr
from ..functions.risk import recency_weight, risk_band, status_weight
from ..sources.schemas import APPLICATION_NAMES

SCORE_DECIMALS = 9


def monthly_risk(credit: DataFrame) -> DataFrame:
    """Each history row with its recency weight, status weight and their product."""
    return credit.select(
        "ID", "MONTHS_BALANCE", "STATUS", "REPORTED_AT",
        recency_weight().alias("recency_weight"),
        status_weight().alias("status_weight"),
        monthly_risk_expr().alias("monthly_risk"),
    )


def risk_score(credit: DataFrame, decimals: int = SCORE_DECIMALS) -> DataFrame:
    """One row per ID: the recency-weighted status sum and its risk band.

    Null terms are skipped; an ID with no weighted term scores 0. The sum is
    rounded before banding so that an exact edge score does not depend on the
    order in which partial sums were added.
    """
    score = F.round(F.coalesce(F.sum(monthly_risk_expr()), F.lit(0.0)), decimals)
    return (credit.where(F.col("ID").isNotNull())
            .groupBy("ID").agg(score.alias("risk_score"))
            .withColumn("risk_level", risk_band("risk_score")))


def label_applicants(applications: DataFrame, credit: DataFrame,
                     keep: list[str] | None = None) -> DataFrame:
    """Inner-join applications to per-ID risk; every application row is kept
    once per occurrence, applications without history and history without an
    application drop out. ``keep`` names extra application columns to carry."""
    risk = risk_score(credit)
    return applications.join(risk, "ID", "inner").select(
        *APPLICATION_NAMES, "risk_score", "risk_level", *(keep or []))


def risk_level_summary(labelled: DataFrame) -> DataFrame:
    """Counts, distinct IDs, income and mean score per risk level."""
    return labelled.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("n_applications"),
        F.countDistinct("ID").alias("n_ids"),
        F.avg("AMT_INCOME_TOTAL").alias("avg_income"),
        F.min("AMT_INCOME_TOTAL").alias("min_income"),
        F.max("AMT_INCOME_TOTAL").alias("max_income"),
        F.avg("risk_score").alias("avg_risk_score"),
    )


def risk_by_segment(labelled: DataFrame) -> DataFrame:
    """Risk-level mix, income and mean score per (income type, education)."""
    keys = ["NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE"]
    cells = labelled.groupBy(*keys, "risk_level").agg(
        F.count(F.lit(1)).alias("n_applications"),
        F.avg("AMT_INCOME_TOTAL").alias("avg_income"),
        F.avg("risk_score").alias("avg_risk_score"),
    )
    # The segment total is a window over the small aggregated table, not the rows.
    seg = Window.partitionBy(*keys)
    return cells.select(
        *keys, "risk_level", "n_applications",
        (F.col("n_applications") / F.sum("n_applications").over(seg)).alias("share"),
        "avg_income", "avg_risk_score",
    )


def class_weights(labelled: DataFrame, label: str = "risk_level") -> DataFrame:
    """Balanced weights ``N / (K * n_class)`` per class present."""
    counts = labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    everything = Window.partitionBy()
    return counts.select(
        label, "n_rows",
        (F.sum("n_rows").over(everything)
         / (F.count(F.lit(1)).over(everything) * F.col("n_rows"))).alias("weight"),
    )


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def risk_score_quantiles(scores: DataFrame, probabilities: list[float] = DECILES,
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the per-ID score within each risk level.

    ``percentile_approx`` keeps a bounded-size sketch per level and merges it
    map-side; its rank error is at most ``n / accuracy``.
    """
    q = F.percentile_approx("risk_score", probabilities, accuracy)
    per = scores.groupBy("risk_level").agg(F.count(F.lit(1)).alias("n_ids"), q.alias("q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probabilities]).alias("p"),
                         F.col("q").alias("value"))
    return (per.select("risk_level", "n_ids", F.explode(pairs).alias("e"))
            .select("risk_level", F.col("e.p").alias("p"), F.col("n_ids").cast("long"),
                    F.col("e.value").alias("value")))
