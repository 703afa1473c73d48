"""Classification metrics as DataFrames: confusion matrix, accuracy, per-class
report, weighted F1, one-vs-rest ROC curves and areas.

The metrics work on a long "evaluation" table with one row per scored case:
``model``, ``truth``, ``prediction`` and one probability column per risk level.
Everything is grouped by ``model`` so one pass evaluates any number of models.

Scale notes: ROC points are computed on per-score aggregates (ties collapse
before the shuffle). Cumulative counts use a two-level prefix sum over score
buckets, so no single task has to sort all scores of a model and class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.risk import utc_date
from ..sources.schemas import RISK_LEVELS
from .ranking import in_ranges
from .risk import risk_score

# Probability column of each risk level, in class-id order.
SCORE_COLUMNS = {"High Risk": "P_HIGH", "Medium Risk": "P_MEDIUM", "No Risk": "P_NO_RISK"}
RESULT_COLUMNS = ["P_HIGH", "P_MEDIUM", "P_NO_RISK", "PREDICTED_LEVEL"]


def successful_scores(score_log: DataFrame) -> DataFrame:
    """Distinct score-log rows whose four result columns are all present."""
    ok = None
    for c in RESULT_COLUMNS:
        cond = F.col(c).isNotNull()
        ok = cond if ok is None else (ok & cond)
    return score_log.where(ok).distinct()


def evaluation_rows(score_log: DataFrame, credit: DataFrame) -> DataFrame:
    """Logged predictions joined to the history-derived truth of their ID."""
    truth = risk_score(credit).select("ID", F.col("risk_level").alias("truth"))
    return (successful_scores(score_log).join(truth, "ID", "inner")
            .select(F.col("MODEL").alias("model"), "ID", "SCORED_AT", "truth",
                    F.col("PREDICTED_LEVEL").alias("prediction"),
                    "P_HIGH", "P_MEDIUM", "P_NO_RISK"))


def _pair_counts(ev: DataFrame) -> DataFrame:
    """Rows per (model, truth, prediction); a small table."""
    return ev.groupBy("model", "truth", "prediction").agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(ev: DataFrame, levels: list[str] = RISK_LEVELS) -> DataFrame:
    """Counts for all 9 (true, predicted) level pairs of every model, zeros included."""
    pairs = F.array(*[F.struct(F.lit(t).alias("true_level"), F.lit(p).alias("predicted_level"))
                      for t in levels for p in levels])
    grid = (ev.select("model").distinct()
            .select("model", F.explode(pairs).alias("cell"))
            .select("model", "cell.true_level", "cell.predicted_level"))
    counts = _pair_counts(ev).select("model", F.col("truth").alias("true_level"),
                                     F.col("prediction").alias("predicted_level"), "n")
    return (grid.join(counts, ["model", "true_level", "predicted_level"], "left")
            .select("model", "true_level", "predicted_level",
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def accuracy(ev: DataFrame) -> DataFrame:
    return ev.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("truth") == F.col("prediction")).cast("double")).alias("accuracy"))


def _per_level(ev: DataFrame, group: list[str], levels: list[str]) -> DataFrame:
    """precision, recall, f1 and support per group and level (0/0 gives 0)."""
    pc = ev.groupBy(*group, "truth", "prediction").agg(F.count(F.lit(1)).alias("n"))
    per = []
    for lvl in levels:
        agg = pc.groupBy(*group).agg(
            F.sum(F.when((F.col("truth") == lvl) & (F.col("prediction") == lvl), F.col("n"))
                  .otherwise(0)).alias("tp"),
            F.sum(F.when(F.col("prediction") == lvl, F.col("n")).otherwise(0)).alias("pred"),
            F.sum(F.when(F.col("truth") == lvl, F.col("n")).otherwise(0)).alias("support"),
        ).withColumn("class", F.lit(lvl))
        per.append(agg)
    out = per[0]
    for p in per[1:]:
        out = out.unionByName(p)
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("pred")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support")), F.lit(0.0))
    out = out.select(*group, "class", precision.alias("precision"), recall.alias("recall"),
                     F.col("support").cast("long").alias("support"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return out.withColumn("f1", f1)


def class_report(ev: DataFrame, levels: list[str] = RISK_LEVELS) -> DataFrame:
    """Per-level precision/recall/F1/support plus macro and weighted averages."""
    per = _per_level(ev, ["model"], levels)
    k = float(len(levels))
    totals = per.groupBy("model")
    macro = totals.agg(*(F.sum(m) / k for m in ["precision", "recall", "f1"]),
                       F.sum("support").alias("support"))
    macro = macro.toDF("model", "precision", "recall", "f1", "support").withColumn(
        "class", F.lit("macro avg"))
    w = F.sum("support")
    weighted = totals.agg(*(F.coalesce(F.try_divide(F.sum(F.col(m) * F.col("support")), w),
                                       F.lit(0.0)) for m in ["precision", "recall", "f1"]),
                          w.alias("support"))
    weighted = weighted.toDF("model", "precision", "recall", "f1", "support").withColumn(
        "class", F.lit("weighted avg"))
    cols = ["model", "class", "precision", "recall", "f1", "support"]
    return (per.select(*cols).unionByName(macro.select(*cols)).unionByName(weighted.select(*cols))
            .withColumn("support", F.col("support").cast("long")))


def weighted_f1_by(ev: DataFrame, group: list[str], levels: list[str] = RISK_LEVELS) -> DataFrame:
    """Support-weighted F1 and row count per group."""
    per = _per_level(ev, group, levels)
    return per.groupBy(*group).agg(
        F.sum("support").cast("long").alias("n_rows"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")),
                   F.lit(0.0)).alias("f1_weighted"))


def weighted_f1(ev: DataFrame, levels: list[str] = RISK_LEVELS) -> DataFrame:
    return weighted_f1_by(ev, ["model"], levels).select("model", "n_rows", "f1_weighted")


def _score_long(ev: DataFrame, score_cols: dict[str, str]) -> DataFrame:
    """(model, class, score, is_pos) for every evaluation row and level."""
    entries = ", ".join(f"'{lvl}', `{col}`" for lvl, col in score_cols.items())
    return ev.selectExpr(
        "model", "truth",
        f"stack({len(score_cols)}, {entries}) AS (class, score)",
    ).select("model", "class", "score", (F.col("truth") == F.col("class")).alias("is_pos"))


def _score_points(ev: DataFrame, score_cols: dict[str, str], buckets: int | None) -> DataFrame:
    """Per (model, class, distinct score): positives and negatives scoring at
    least that score, plus class totals. Two-level prefix sums: bucket totals
    (a small table) give each bucket's offset; a window inside each bucket gives
    the rest. Buckets hold about equally many distinct scores, however close
    together a confident model's scores are; there are as many as shuffle
    partitions unless ``buckets`` is given."""
    long = _score_long(ev, score_cols)
    pts = long.groupBy("model", "class", "score").agg(
        F.sum(F.col("is_pos").cast("long")).alias("pos"),
        F.sum((~F.col("is_pos")).cast("long")).alias("neg"))
    # Buckets are monotone in the score (higher score -> higher bucket).
    n = buckets or int(ev.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pts = in_ranges(pts, n, ["model", "class", "score"], "bucket")
    bt = pts.groupBy("model", "class", "bucket").agg(F.sum("pos").alias("bpos"),
                                                     F.sum("neg").alias("bneg"))
    higher = (Window.partitionBy("model", "class").orderBy(F.desc("bucket"))
              .rowsBetween(Window.unboundedPreceding, -1))
    whole = Window.partitionBy("model", "class")
    bt = bt.select("model", "class", "bucket",
                   F.coalesce(F.sum("bpos").over(higher), F.lit(0)).alias("pos_above"),
                   F.coalesce(F.sum("bneg").over(higher), F.lit(0)).alias("neg_above"),
                   F.sum("bpos").over(whole).alias("P"),
                   F.sum("bneg").over(whole).alias("N"))
    inside = (Window.partitionBy("model", "class", "bucket").orderBy(F.desc("score"))
              .rowsBetween(Window.unboundedPreceding, 0))
    return (pts.join(bt, ["model", "class", "bucket"], "inner")
            .select("model", "class", "score", "pos", "neg", "P", "N",
                    (F.col("pos_above") + F.sum("pos").over(inside)).alias("tp"),
                    (F.col("neg_above") + F.sum("neg").over(inside)).alias("fp")))


def roc_curve(ev: DataFrame, score_cols: dict[str, str] = SCORE_COLUMNS,
              buckets: int | None = None) -> DataFrame:
    """One-vs-rest ROC points per model and level, plus the (+inf, 0, 0) start."""
    pts = _score_points(ev, score_cols, buckets)
    body = pts.select("model", "class", F.col("score").alias("threshold"),
                      F.try_divide(F.col("fp").cast("double"), F.col("N")).alias("fpr"),
                      F.try_divide(F.col("tp").cast("double"), F.col("P")).alias("tpr"))
    # Every evaluated model has a point table for each level, so the start
    # rows come from the same per-score table (one lineage, reused exchange).
    totals = pts.groupBy("model", "class").agg(F.max("P").alias("P"), F.max("N").alias("N"))
    starts = totals.select("model", "class", F.lit(float("inf")).alias("threshold"),
                           F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                           F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    return starts.unionByName(body)


def class_auc(ev: DataFrame, score_cols: dict[str, str] = SCORE_COLUMNS,
              buckets: int | None = None) -> DataFrame:
    """Trapezoid ROC area per model and level: P(pos > neg) + 0.5 P(tie).

    Summed from per-score aggregates; no point list needs ordering.
    """
    pts = _score_points(ev, score_cols, buckets)
    # Negatives strictly below s = N - fp(s); ties count one half.
    term = F.col("pos") * (F.col("N") - F.col("fp") + 0.5 * F.col("neg"))
    return pts.groupBy("model", "class").agg(
        F.first("P").alias("P"), F.first("N").alias("N"), F.sum(term).alias("u")
    ).select("model", "class",
             F.when((F.col("P") > 0) & (F.col("N") > 0),
                    F.col("u") / (F.col("P") * F.col("N"))).alias("auc"),
             F.col("P").cast("long").alias("n_positive"))


def approx_class_auc(ev: DataFrame, score_cols: dict[str, str] = SCORE_COLUMNS,
                     bins: int = 1000) -> DataFrame:
    """ROC area from scores grouped into ``bins`` equal-width bins; pairs in the
    same bin count one half. The per-model work is bounded by ``bins`` rows."""
    long = _score_long(ev, score_cols)
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1))
    hist = long.groupBy("model", "class", b.cast("int").alias("bin")).agg(
        F.sum(F.col("is_pos").cast("long")).alias("pos"),
        F.sum((~F.col("is_pos")).cast("long")).alias("neg"))
    below = (Window.partitionBy("model", "class").orderBy("bin")
             .rowsBetween(Window.unboundedPreceding, -1))
    hist = hist.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    term = F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))
    return hist.groupBy("model", "class").agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum(term).alias("u")
    ).select("model", "class",
             F.when((F.col("P") > 0) & (F.col("N") > 0),
                    F.col("u") / (F.col("P") * F.col("N"))).alias("auc"),
             F.col("P").cast("long").alias("n_positive"))


def multiclass_auc(aucs: DataFrame) -> DataFrame:
    """Support-weighted and macro means of the per-level areas that exist."""
    has = F.col("auc").isNotNull()
    return aucs.groupBy("model").agg(
        F.try_divide(F.sum(F.when(has, F.col("n_positive") * F.col("auc"))),
                     F.sum(F.when(has, F.col("n_positive")))).alias("auc_weighted"),
        F.avg("auc").alias("auc_macro"))


def compare_models(ev: DataFrame) -> DataFrame:
    """Rows, weighted F1 and weighted one-vs-rest ROC area per model."""
    f1 = weighted_f1(ev)
    auc = multiclass_auc(class_auc(ev)).select("model", F.col("auc_weighted").alias("roc_auc"))
    return (f1.join(auc, "model", "left")
            .select("model", "n_rows", F.col("f1_weighted").alias("f1_score"), "roc_auc"))


def daily_model_accuracy(ev: DataFrame) -> DataFrame:
    """Rows, accuracy and weighted F1 per model and UTC scoring day."""
    day = ev.withColumn("score_date", utc_date("SCORED_AT"))
    acc = day.groupBy("model", "score_date").agg(
        F.avg((F.col("truth") == F.col("prediction")).cast("double")).alias("accuracy"))
    f1 = weighted_f1_by(day, ["model", "score_date"])
    return (f1.join(acc, ["model", "score_date"], "inner")
            .select("model", "score_date", "n_rows", "accuracy", "f1_weighted"))


def latest_model_scores(score_log: DataFrame) -> DataFrame:
    """The latest successful score of every (ID, MODEL) pair.

    Ties on time go to the greatest P_HIGH, then P_MEDIUM, then P_NO_RISK. A
    single ``max`` over a struct keeps this a partial aggregation.
    """
    ok = successful_scores(score_log)
    best = F.max(F.struct("SCORED_AT", "P_HIGH", "P_MEDIUM", "P_NO_RISK", "PREDICTED_LEVEL"))
    return (ok.groupBy("ID", "MODEL").agg(best.alias("b"))
            .select("ID", "MODEL", "b.SCORED_AT", "b.P_HIGH", "b.P_MEDIUM", "b.P_NO_RISK",
                    "b.PREDICTED_LEVEL"))
