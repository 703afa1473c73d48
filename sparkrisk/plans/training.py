"""The whole training run, in the original order (resample, then split) or in
leak-free order (split first, fit everything on the training part only).

Every stage writes its tables, models and encoder to the run folder, which also cuts
their lineage. A run that was stopped goes on from its last finished stage when it is
started again in the same folder, see :mod:`.runs`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics
from ..operators.learners import (BoostParams, Fitted, as_evaluation, fit_boosted_trees,
                                  fit_forest, fit_stumps)
from ..operators.pipeline import FeatureEncoder, impute_missing_values
from ..operators.resampling import check_classes, edited_neighbours, smote
from ..operators.risk import label_applicants
from ..operators.scoring import score_requests
from ..operators.splitting import stratified_folds, stratified_split
from ..operators.tuning import draw_boost_settings, draw_forest_settings, random_search
from ..session import checkpoint_root
from ..sources.schemas import FEATURES, RISK_LEVELS
from .runs import Run

MODEL_ORDER = ["RF", "AdaBoost", "XGBoost", "RF_Tuned", "XGB_Tuned"]


def written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class RunSettings:
    seed: int = 42
    test_size: float = 0.2
    forest_settings: int = 10
    boost_settings: int = 20
    folds: int = 5
    stump_rounds: int = 50
    boost: BoostParams = field(default_factory=BoostParams)


def encode_labelled(labelled: DataFrame, run: Run, seed: int = 42):
    """Impute, fit the encoder, write the feature table; returns (encoder, features)."""
    imputed = run.table("imputed", lambda: impute_missing_values(labelled, seed))
    encoder = FeatureEncoder.load(run.spark, run.make("encoder", lambda path: FeatureEncoder.fit(imputed, seed).save(path)))
    return encoder, run.table("features", lambda: encoder.transform(imputed, keep=["row_key", "ID", "risk_level"]))


def resample(features: DataFrame, seed: int = 42) -> DataFrame:
    """SMOTE to the largest class, then edited-nearest-neighbour cleaning, which reads the
    grown rows several times."""
    checkpoint_root(features.sparkSession)
    grown = smote(features.select("row_key", "risk_level", *FEATURES), FEATURES, seed=seed).checkpoint()
    return edited_neighbours(grown, FEATURES)


def evaluate(preds: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(long evaluation rows of all models, one summary row per model)."""
    ev = None
    for name, p in preds.items():
        e = as_evaluation(p, name)
        ev = e if ev is None else ev.unionByName(e)
    acc = metrics.accuracy(ev)
    f1 = metrics.weighted_f1(ev).select("model", F.col("f1_weighted").alias("f1_score"))
    auc = metrics.multiclass_auc(metrics.class_auc(ev)).select(
        "model", F.col("auc_weighted").alias("roc_auc"))
    summary = acc.join(f1, "model").join(auc, "model", "left").select(
        "model", "accuracy", "f1_score", "roc_auc")
    return ev, summary


def write_reports(ev: DataFrame, run: Run) -> None:
    run.table("confusion_matrix", lambda: metrics.confusion_matrix(ev))
    run.table("class_report", lambda: metrics.class_report(ev))
    run.table("roc_curve", lambda: metrics.roc_curve(ev))


def fitted(name: str, kind: str, run: Run, fit: Callable[[], Fitted]) -> Fitted:
    """The model ``name`` of the run, fitted unless it was before."""
    return Fitted.load(kind, run.make(f"models/{name}", lambda path: fit().save(path)), FEATURES)


def train_three(train: DataFrame, run: Run, s: RunSettings) -> dict[str, Fitted]:
    return {
        "RF": fitted("RF", "forest", run, lambda: fit_forest(train, FEATURES, seed=s.seed)),
        "AdaBoost": fitted("AdaBoost", "stumps", run, lambda: fit_stumps(train, FEATURES, rounds=s.stump_rounds)),
        "XGBoost": fitted("XGBoost", "trees", run, lambda: fit_boosted_trees(train, FEATURES, s.boost, seed=s.seed)),
    }


def search(kind: str, train: Callable[[], DataFrame], run: Run, s: RunSettings) -> tuple[list, DataFrame]:
    """The settings of ``kind``, RF or XGB, that were drawn, and the scores of each."""
    settings = draw_forest_settings(s.forest_settings, s.seed) if kind == "RF" else draw_boost_settings(s.boost_settings, s.seed)

    def build() -> DataFrame:
        folded = run.table(f"folds/{kind}", lambda: stratified_folds(train(), key_cols=["row_key"], n_folds=s.folds, seed=s.seed))
        return random_search(kind, folded, FEATURES, settings, s.folds)
    return settings, run.table(f"search_scores/{kind}", build)


def tune(kind: str, train: Callable[[], DataFrame], run: Run, s: RunSettings) -> tuple[Fitted, DataFrame]:
    """Search the settings of ``kind``, RF or XGB, and refit the best on all of ``train``.

    Returns the model, saved as ``<kind>_Tuned``, and the scores of every setting."""
    settings, scores = search(kind, train, run, s)

    def fit() -> Fitted:
        best = settings[scores.where("rank = 1").first()["setting"] - 1]
        return (fit_forest if kind == "RF" else fit_boosted_trees)(train(), FEATURES, best, seed=s.seed)
    return fitted(f"{kind}_Tuned", "forest" if kind == "RF" else "trees", run, fit), scores


def train_and_report(spark: SparkSession, applications: DataFrame, credit: DataFrame, path: str,
                     s: RunSettings | None = None, split_first: bool = False,
                     requests: DataFrame | None = None) -> dict:
    """Label, impute, encode, resample, split, train three models, tune two, report,
    and score ``requests``, if there are any, with the tuned forest. ``applications``
    must carry ``row_key`` (see sources.with_row_key). A run that is started again in
    ``path`` must have the same inputs and settings."""
    s, run = s or RunSettings(), Run(spark, path)
    labelled = run.table("labelled", lambda: label_applicants(applications, credit, keep=["row_key"]))

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        flagged = run.table("split", lambda: stratified_split(rows, key_cols=["row_key"], test_size=s.test_size, seed=s.seed))
        return flagged.where(~F.col("is_test")), flagged.where(F.col("is_test"))

    if split_first:
        train_rows, test_rows = (rows.drop("is_test") for rows in split(labelled))
        encoder, features = encode_labelled(train_rows, run, s.seed)
        test = run.table("test_features", lambda: encoder.transform(test_rows, keep=["row_key", "ID", "risk_level"])) \
            .withColumn("is_synthetic", F.lit(False))
        train = run.table("train", lambda: resample(features, s.seed))
        check_classes(train, "risk_level", RISK_LEVELS)
    else:
        encoder, features = encode_labelled(labelled, run, s.seed)
        balanced = run.table("resampled", lambda: resample(features, s.seed))
        check_classes(balanced, "risk_level", RISK_LEVELS)
        train, test = split(balanced)
    models = train_three(train, run, s)
    searched = {kind: tune(kind, lambda: train, run, s) for kind in ("RF", "XGB")}
    models.update({f"{kind}_Tuned": model for kind, (model, _) in searched.items()})
    scores = searched["RF"][1].unionByName(searched["XGB"][1])
    ev, summary = evaluate({n: run.table(f"predictions/{n}", lambda n=n: models[n].predict(test)) for n in MODEL_ORDER})
    write_reports(ev, run)
    for name in MODEL_ORDER:
        run.table(f"importances/{name}", models[name].importances)
    if requests is not None:
        scored, rejected = score_requests(requests, applications, encoder, models["RF_Tuned"])
        run.table("rejected_requests", lambda: rejected)
        run.table("scored_requests", lambda: scored)
    comparison = run.table("comparison", lambda: summary.select("model", "f1_score", "roc_auc"))
    return {"encoder": encoder, "models": models, "scores": scores, "comparison": comparison,
            "summary": summary, "train": train, "test": test}
