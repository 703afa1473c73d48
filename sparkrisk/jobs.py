"""One function per named query: ``job(spark, data_dir) -> DataFrame``.

Each job reads the source tables it needs from ``data_dir`` (one Parquet file
or folder per table, named after the table) with their declared schemas and
returns a lazy DataFrame, or — for jobs whose purpose includes writing tables —
writes them into a fresh folder under the warehouse (see
:func:`sparkrisk.session.warehouse_root`) and returns the written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import features as feat
from .operators import metrics, outliers, portfolio, quality, risk, splitting
from .operators import encoding
from .operators.encoding import OrdinalEncoderModel
from .session import measured_broadcasts, new_run_dir
from .sources import CATEGORY_COLUMNS, FEATURES, read_table, read_table_keyed

LABEL_ENCODED = CATEGORY_COLUMNS + ["OCCUPATION_TYPE"]


def _apps(spark, d):
    return read_table(spark, d, "application_record")


def _credit(spark, d):
    return read_table(spark, d, "credit_record")


def _labelled(spark, d) -> DataFrame:
    return risk.label_applicants(_apps(spark, d), _credit(spark, d))


def _evaluation(spark, d) -> DataFrame:
    return metrics.evaluation_rows(read_table(spark, d, "score_log"), _credit(spark, d))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return it read back, which
    also cuts the lineage of whatever produced it."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# --- labelling ---------------------------------------------------------------

def monthly_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency weight, status weight and their product for every history row."""
    return risk.monthly_risk(_credit(spark, data_dir))


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ID risk score and risk level."""
    return risk.risk_score(_credit(spark, data_dir))


def label_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with their ID's risk score and level; written as a table."""
    out = new_run_dir(spark, "labelled")
    return write_table(_labelled(spark, data_dir), out)


def risk_level_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants, distinct IDs, income and mean score per risk level."""
    return risk.risk_level_summary(_labelled(spark, data_dir))


def risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk mix, income and mean score per income type and education."""
    return risk.risk_by_segment(_labelled(spark, data_dir))


def segment_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of High Risk labels per income type, education and ten years of age."""
    return portfolio.segment_default_rates(_labelled(spark, data_dir))


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often accounts move from one repayment status to another from month to month."""
    from .plans.incremental import latest_per_month
    return portfolio.status_roll_rates(latest_per_month(_credit(spark, data_dir)))


def risk_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score and level of every ID as they stood in each month."""
    return portfolio.risk_level_history(_credit(spark, data_dir))


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed share per model, risk level and tenth of the probability."""
    return portfolio.calibration_report(_evaluation(spark, data_dir))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights of the risk levels."""
    return risk.class_weights(_labelled(spark, data_dir))


# --- history and application quality -----------------------------------------

def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-ID history profile: months covered, rows, worst overdue status, overdue months, invalid codes."""
    return quality.account_summary(_credit(spark, data_dir))


def status_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct IDs per month and status code, with each code's share of its month."""
    return quality.status_mix_by_month(_credit(spark, data_dir))


def credit_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts of the history feed, one row per check."""
    return quality.credit_quality_report(_credit(spark, data_dir), _apps(spark, data_dir))


def late_reports_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late rows (over 30 days after month end) and the largest delay per reported month."""
    return quality.late_reports_by_month(_credit(spark, data_dir))


def unmatched_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs present in only one of applications and history, with their row counts."""
    return quality.unmatched_ids(_apps(spark, data_dir), _credit(spark, data_dir))


def duplicate_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs on more than one application row and whether those rows differ."""
    return quality.duplicate_applicants(_apps(spark, data_dir))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, the unknown-employment sentinel and counts above caps per application column."""
    return quality.missing_value_report(_apps(spark, data_dir))


def approx_active_accounts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and approximate distinct accounts with a loan per month (exact when small)."""
    return quality.approx_active_accounts_by_month(_credit(spark, data_dir))


def validate_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity flags per request; invalid requests and reasons are written out."""
    checked = quality.validate_scoring_requests(read_table(spark, data_dir, "scoring_requests"),
                                                _apps(spark, data_dir))
    out = write_table(checked, new_run_dir(spark, "request-checks"))
    reason = F.concat_ws(", ", F.when(F.col("bad_flag"), F.lit("unparseable flag")),
                         F.when(F.col("unseen_category"), F.lit("unseen category")))
    out.where(~F.col("valid")).withColumn("reason", reason) \
       .write.parquet(new_run_dir(spark, "invalid-requests"))
    return out


# --- features ------------------------------------------------------------------

def clean_days_employed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and cleaned employment days (positive values mean unknown)."""
    return feat.clean_days_employed(_apps(spark, data_dir))


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications with employment cleaned, counts capped, AGE and EXPERIENCE_LEVEL added."""
    return feat.engineer_features(_apps(spark, data_dir))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model inputs of scoring requests: flags parsed, features derived, one row per request."""
    return feat.request_features(read_table(spark, data_dir, "scoring_requests"))


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted-position codes of the categorical application columns."""
    return encoding.label_encode(_apps(spark, data_dir), LABEL_ENCODED)


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of the 15 features of scoring requests, fitted on applications."""
    fitted = OrdinalEncoderModel.fit(feat.engineer_features(_apps(spark, data_dir)), FEATURES)
    reqs = feat.request_features(read_table(spark, data_dir, "scoring_requests"))
    return fitted.transform_long(reqs, "REQUEST_ID")


# --- outliers ------------------------------------------------------------------

def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences, whiskers and outlier counts of the numeric features."""
    return outliers.box_stats(feat.engineer_features(_apps(spark, data_dir)))


def approx_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics from approximate quartiles, for very large tables."""
    return outliers.box_stats(feat.engineer_features(_apps(spark, data_dir)),
                              approx_accuracy=10_000)


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature value beyond its 1.5 IQR fences, with its side."""
    return outliers.outlier_rows(feat.engineer_features(_apps(spark, data_dir)))


def iqr_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric features clipped to their 1.5 IQR fences."""
    return outliers.iqr_cap(feat.engineer_features(_apps(spark, data_dir)))


# --- splitting -----------------------------------------------------------------

def _labelled_keyed(spark, d) -> DataFrame:
    """Labelled rows plus ``row_key``, the identity of each application row."""
    apps = read_table_keyed(spark, d, "application_record")
    return risk.label_applicants(apps, _credit(spark, d), keep=["row_key"])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of labelled rows with exact per-level test counts.

    The flagged rows are written; the returned table summarises them."""
    flagged = splitting.stratified_split(_labelled_keyed(spark, data_dir), key_cols=["row_key"])
    written = write_table(flagged, new_run_dir(spark, "split"))
    return splitting.split_summary(written)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five class-balanced folds of labelled rows; rows are written with their fold."""
    folded = splitting.stratified_folds(_labelled_keyed(spark, data_dir), key_cols=["row_key"])
    written = write_table(folded, new_run_dir(spark, "folds"))
    return splitting.fold_summary(written)


# --- score log evaluation --------------------------------------------------------

def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions by true and predicted level per model, zero cells included."""
    return metrics.confusion_matrix(_evaluation(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of logged predictions equal to the history-derived level, per model."""
    return metrics.accuracy(_evaluation(spark, data_dir))


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per level and model, with macro and weighted means."""
    return metrics.class_report(_evaluation(spark, data_dir))


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted F1 of the logged predictions per model."""
    return metrics.weighted_f1(_evaluation(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest ROC points per model and level from the logged probabilities."""
    return metrics.roc_curve(_evaluation(spark, data_dir))


def class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under each model's one-vs-rest ROC curve per level."""
    return metrics.class_auc(_evaluation(spark, data_dir))


def approx_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC areas from binned scores, for very large score logs."""
    return metrics.approx_class_auc(_evaluation(spark, data_dir))


def multiclass_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support-weighted and macro means of the per-level ROC areas per model."""
    return metrics.multiclass_auc(metrics.class_auc(_evaluation(spark, data_dir)))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, weighted F1 and weighted ROC area per model from the score log."""
    return metrics.compare_models(_evaluation(spark, data_dir))


def daily_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, accuracy and weighted F1 per model and UTC scoring day."""
    return metrics.daily_model_accuracy(_evaluation(spark, data_dir))


def latest_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest successful score of every applicant and model."""
    return metrics.latest_model_scores(read_table(spark, data_dir, "score_log"))


def approx_risk_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of the per-ID risk score within each level."""
    from .operators.risk import risk_score_quantiles
    return risk_score_quantiles(risk.risk_score(_credit(spark, data_dir)))


# --- ingestion and incremental upkeep ----------------------------------------------

def ingest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted application rows; rejected ones go to a quarantine table."""
    from .sources import split_applications, write_split
    valid, invalid = split_applications(_apps(spark, data_dir))
    run = new_run_dir(spark, "ingest-applications")
    return write_split(valid, invalid, f"{run}/application_record", f"{run}/quarantine")


def ingest_credit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid history rows; distinct invalid ones go to quarantine."""
    from .sources import split_credit_records, write_split
    valid, invalid = split_credit_records(_credit(spark, data_dir))
    run = new_run_dir(spark, "ingest-credit")
    return write_split(valid, invalid, f"{run}/credit_record", f"{run}/quarantine")


def upsert_credit_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed merged into a fresh account-month table (latest report wins)."""
    from .plans.incremental import upsert_credit_months as upsert
    root = new_run_dir(spark, "credit-months")
    return upsert(spark, root, _credit(spark, data_dir), batch_id="full-feed")


def refresh_risk_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels as of 2027-01-01 refreshed with every row reported after it."""
    from .plans.incremental import DEFAULT_CUTOFF, build_labels, refresh_labels
    root = new_run_dir(spark, "risk-labels")
    credit = _credit(spark, data_dir)
    build_labels(spark, root, credit, DEFAULT_CUTOFF)
    return refresh_labels(spark, root, credit)


# --- streaming ------------------------------------------------------------------------

def stream_ingest_credit_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validating, de-duplicating feed ingest to the end of the input."""
    from .sources.schemas import CREDIT_SCHEMA
    from .streaming.feed import read_stream, start_ingest
    run = new_run_dir(spark, "stream-ingest")
    start_ingest(read_stream(spark, data_dir, "credit_record"), f"{run}/credit_record",
                 f"{run}/quarantine", f"{run}/_checkpoint")
    return spark.read.schema(CREDIT_SCHEMA).parquet(f"{run}/credit_record")


def stream_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-ID risk stream to the end of the input; the ID table."""
    from .streaming.feed import read_risk_scores, read_stream, start_risk_scores
    run = new_run_dir(spark, "stream-risk")
    start_risk_scores(read_stream(spark, data_dir, "credit_record"), f"{run}/scores",
                      f"{run}/_checkpoint")
    return read_risk_scores(spark, f"{run}/scores")


def stream_daily_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily feed monitor to the end of the input; the per-day table."""
    from .streaming.feed import read_daily_counts, read_stream, start_daily_counts
    run = new_run_dir(spark, "stream-daily")
    start_daily_counts(read_stream(spark, data_dir, "credit_record"), f"{run}/daily",
                       f"{run}/_checkpoint")
    return read_daily_counts(spark, f"{run}/daily")


# --- imputation and encoding ------------------------------------------------------------

def impute_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applications with null occupations filled by a decision tree."""
    from .operators.pipeline import impute_occupation as fill
    lab = _labelled(spark, data_dir)
    return fill(lab).select(*lab.columns)


def impute_days_employed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation filled, then unknown employment days classified among observed values."""
    from .operators.pipeline import impute_days_employed as fill_days
    from .operators.pipeline import impute_occupation as fill
    lab = _labelled(spark, data_dir)
    return fill_days(fill(lab).persist()).select(*lab.columns)


def impute_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled applications with occupation, then unknown employment days, filled."""
    from .operators.pipeline import impute_missing_values as fill
    lab = _labelled(spark, data_dir)
    return fill(lab).select(*lab.columns)


def impute_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """ID and EXPERIENCE_LEVEL of every application, gaps filled by a decision tree."""
    from .operators.pipeline import experience_imputer
    derived = feat.engineer_features(_apps(spark, data_dir)).persist()
    return experience_imputer(derived).transform(derived).select("ID", "EXPERIENCE_LEVEL")


# Tables derived deterministically from the inputs (encoded features, splits)
# are written once per Spark application and input fingerprint and reused by
# later jobs of the same application, like a persisted DataFrame.
_SESSION_TABLES: dict[tuple, str] = {}


def _session_table(spark: SparkSession, data_dir: str, stage: str, build) -> DataFrame:
    """``build(run_dir) -> path`` once per application and inputs; then reuse."""
    key = (spark.sparkContext.applicationId,
           _input_fingerprint(spark, data_dir, ["application_record", "credit_record"]), stage)
    path = _SESSION_TABLES.get(key)
    if path is None:
        with measured_broadcasts(spark):
            path = build(new_run_dir(spark, stage))
        _SESSION_TABLES[key] = path
    return spark.read.parquet(path)


def _encoded(spark: SparkSession, data_dir: str, run: str | None = None) -> DataFrame:
    """Encoded labelled rows (row_key, ID, risk_level, 15 codes); the encoder is
    saved beside them (see :func:`_encoder`)."""
    from .plans.runs import Run
    from .plans.training import encode_labelled

    def build(run_dir):
        run = Run(spark, run_dir)
        # Written first, as the imputers read it several times.
        encode_labelled(run.table("labelled", lambda: _labelled_keyed(spark, data_dir)), run)
        return f"{run_dir}/features"
    return _session_table(spark, data_dir, "encoded", build)


def _encoder(spark: SparkSession, data_dir: str):
    """The feature encoder fitted together with :func:`_encoded`'s table."""
    from .operators.pipeline import FeatureEncoder
    _encoded(spark, data_dir)
    key = (spark.sparkContext.applicationId,
           _input_fingerprint(spark, data_dir, ["application_record", "credit_record"]),
           "encoded")
    return FeatureEncoder.load(spark, _SESSION_TABLES[key].rsplit("/", 1)[0] + "/encoder")


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the feature encoder; write and return the 15 feature codes."""
    return _encoded(spark, data_dir).select("ID", "risk_level", *FEATURES)


# --- neighbours and resampling ------------------------------------------------------------

def _neighbours(spark, data_dir, exact: bool) -> DataFrame:
    from .operators.neighbours import nearest_neighbours
    feats = _encoded(spark, data_dir, new_run_dir(spark, "neighbours"))
    nn = nearest_neighbours(feats, FEATURES, 5, ["risk_level"], exact=exact)
    ids = feats.select(F.col("row_key").alias("neighbour_key"), F.col("ID").alias("neighbour_ID"))
    own = feats.select("row_key", "ID")
    return (nn.join(own, "row_key").join(ids, "neighbour_key")
            .select("row_key", "ID", "risk_level", "neighbour_rank", "neighbour_key",
                    "neighbour_ID", "distance"))


def same_class_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact five nearest same-level rows of every encoded labelled row."""
    return _neighbours(spark, data_dir, exact=True)


def approx_same_class_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate five nearest same-level rows of every row, from its nearest cells only."""
    return _neighbours(spark, data_dir, exact=False)


def smote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded rows plus synthetic rows growing every level to the largest."""
    from .operators.resampling import smote as grow
    from .plans.training import written
    run = new_run_dir(spark, "smote")
    feats = _encoded(spark, data_dir, run)
    out = written(grow(feats.select("row_key", "risk_level", *FEATURES), FEATURES),
                  f"{run}/smote")
    return out.select("risk_level", "is_synthetic", *FEATURES)


def edited_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversampled rows kept by edited-nearest-neighbour cleaning (k = 3)."""
    return _resampled(spark, data_dir).select("risk_level", "is_synthetic", *FEATURES)


def resample_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample, clean, then split 80/20 by level; rows with their test flag."""
    train, test = _resampled_split(spark, data_dir)
    return train.unionByName(test).select("risk_level", "is_synthetic", "is_test", *FEATURES)


# --- learners ------------------------------------------------------------------------------

def _plain_split(spark, data_dir, run=None):
    """Encoded rows split 80/20 by level (no resampling)."""
    from .plans.training import written

    def build(run_dir):
        feats = _encoded(spark, data_dir)
        written(splitting.stratified_split(feats, key_cols=["row_key"]), f"{run_dir}/split")
        return f"{run_dir}/split"
    flagged = _session_table(spark, data_dir, "plain-split", build)
    return flagged.where(~F.col("is_test")), flagged.where(F.col("is_test"))


def _learner_job(spark, data_dir, name: str) -> DataFrame:
    from .operators.learners import fit_boosted_trees, fit_forest, fit_stumps
    from .plans.training import written
    run = new_run_dir(spark, name)
    train, test = _plain_split(spark, data_dir, run)
    fit = {"random_forest": lambda: fit_forest(train, FEATURES),
           "adaboost": lambda: fit_stumps(train, FEATURES),
           "gradient_boost": lambda: fit_boosted_trees(train, FEATURES)}[name]()
    fit.save(f"{run}/model")
    pred = written(fit.predict(test), f"{run}/predictions")
    return pred.select("ID", "risk_level", "prediction", "p_high", "p_medium", "p_no_risk")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced forest (100 trees) trained on the split; test predictions."""
    return _learner_job(spark, data_dir, "random_forest")


def adaboost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted stumps (SAMME, up to 50) trained on the split; test predictions."""
    return _learner_job(spark, data_dir, "adaboost")


def gradient_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax boosted trees (100 rounds, depth 6) on the split; test predictions."""
    return _learner_job(spark, data_dir, "gradient_boost")


def _resampled(spark, data_dir) -> DataFrame:
    """Encoded rows grown by SMOTE and cleaned by edited nearest neighbours."""
    from .operators.resampling import check_classes
    from .plans.training import resample, written

    def build(run_dir):
        rows = _encoded(spark, data_dir)
        levels = [r[0] for r in rows.select("risk_level").distinct().collect()]
        check_classes(written(resample(rows), f"{run_dir}/resampled"), "risk_level", levels)
        return f"{run_dir}/resampled"
    return _session_table(spark, data_dir, "resampled", build)


def _resampled_split(spark, data_dir, run=None):
    """Resampled rows split 80/20 by level."""
    from .plans.training import written

    def build(run_dir):
        flagged = splitting.stratified_split(_resampled(spark, data_dir), key_cols=["row_key"])
        written(flagged, f"{run_dir}/split")
        return f"{run_dir}/split"
    flagged = _session_table(spark, data_dir, "resampled-split", build)
    return flagged.where(~F.col("is_test")), flagged.where(F.col("is_test"))


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """RF, AdaBoost and XGBoost on the resampled split; test metrics per model."""
    from .plans.runs import Run
    from .plans.training import RunSettings, evaluate, train_three, write_reports
    run = Run(spark, new_run_dir(spark, "train-models"))
    train, test = _resampled_split(spark, data_dir)
    models = train_three(train, run, RunSettings())
    ev, summary = evaluate({n: run.table(f"predictions/{n}", lambda m=m: m.predict(test)) for n, m in models.items()})
    write_reports(ev, run)
    return run.table("summary", lambda: summary)


def tune_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random search (10 forest, 20 boosted-tree settings, 5 folds); refit best; test metrics."""
    from .plans.training import evaluate, written
    run = new_run_dir(spark, "tune-models")
    _, test = _resampled_split(spark, data_dir, run)
    tuned = {f"{kind}_Tuned": _tuned(spark, data_dir, kind) for kind in ("RF", "XGB")}
    preds = {n: written(m.predict(test), f"{run}/predictions/{n}") for n, (m, *_) in tuned.items()}
    _, summary = evaluate(preds)
    scores = tuned["RF_Tuned"][1].unionByName(tuned["XGB_Tuned"][1])
    best = scores.groupBy(F.concat("model", F.lit("_Tuned")).alias("model")).agg(
        F.count(F.lit(1)).cast("int").alias("n_settings"), F.max("mean_f1").alias("cv_f1"))
    return summary.join(best, "model").select("model", "n_settings", "cv_f1", "f1_score", "roc_auc")


def random_search_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold weighted F1 of every drawn setting on the training rows as they are,
    ranked per learner."""
    from .plans.training import RunSettings, search
    run = _stored_run(spark, data_dir, "search", ["application_record", "credit_record"])
    found = [search(kind, lambda: _plain_split(spark, data_dir)[0], run, RunSettings())[1] for kind in ("RF", "XGB")]
    return found[0].unionByName(found[1])


def _input_fingerprint(spark, data_dir, tables) -> str:
    """Hash of the input files' paths, sizes and modification times."""
    import hashlib
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for t in tables:
        path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{t}.parquet")
        fs = path.getFileSystem(conf)
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(parts)).encode()).hexdigest()[:24]


#: Part of the model store's key: raise it when encoders, resampling or learners change.
MODEL_VERSION = 5


def _stored_run(spark, data_dir, name: str, tables: list[str]):
    """The run ``name`` for these inputs, settings and ``MODEL_VERSION`` in the model
    store. Whatever an earlier application has finished of it is used."""
    import hashlib

    from .plans.runs import Run
    from .plans.training import RunSettings
    from .session import warehouse_root
    settings = hashlib.sha256(repr((RunSettings(), MODEL_VERSION)).encode()).hexdigest()[:12]
    return Run(spark, f"{warehouse_root(spark)}/model-store/{_input_fingerprint(spark, data_dir, tables)}-{settings}-{name}")


def _tuned(spark, data_dir, kind):
    """The tuned model of ``kind`` (RF or XGB) for these inputs, the scores of its
    search, and the run, which holds the fitted encoder too."""
    from .plans.training import RunSettings, tune
    run = _stored_run(spark, data_dir, kind, ["application_record", "credit_record"])
    # Before the model: whoever finds that finds its encoder as well.
    run.make("encoder", lambda path: _encoder(spark, data_dir).save(path))
    return *tune(kind, lambda: _resampled_split(spark, data_dir)[0], run, RunSettings()), run


def _scoring_models(spark, data_dir):
    """The fitted encoder and the tuned forest."""
    from .operators.pipeline import FeatureEncoder
    model, _, run = _tuned(spark, data_dir, "RF")
    return FeatureEncoder.load(spark, f"{run.path}/encoder"), model


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importances of the tuned forest, bound to the 15 feature names."""
    _, model = _scoring_models(spark, data_dir)
    return model.importances()


def score_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score valid requests with the persisted encoder and tuned forest (trained
    and published first when the model store has none for these inputs)."""
    from .operators.scoring import score_requests
    run = new_run_dir(spark, "score")
    encoder, model = _scoring_models(spark, data_dir)
    scored, rejected = score_requests(read_table(spark, data_dir, "scoring_requests"),
                                      _apps(spark, data_dir), encoder, model)
    rejected.write.parquet(f"{run}/rejected")
    out = write_table(scored, f"{run}/scored")
    return out.select("REQUEST_ID", "ID", "risk_level", "p_high", "p_medium", "p_no_risk")


def _whole_run(spark, data_dir, split_first: bool) -> DataFrame:
    from .plans.training import train_and_report as run_all
    run = _stored_run(spark, data_dir, "split-first" if split_first else "resample-first",
                      ["application_record", "credit_record", "scoring_requests"])
    apps = read_table_keyed(spark, data_dir, "application_record")
    return run_all(spark, apps, _credit(spark, data_dir), run.path, split_first=split_first,
                   requests=read_table(spark, data_dir, "scoring_requests"))["comparison"]


def train_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run: five models compared by weighted F1 and ROC area. A run that was
    stopped goes on where it was."""
    return _whole_run(spark, data_dir, split_first=False)


def train_and_report_split_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole run in leak-free order: split first, fit on the training part only."""
    return _whole_run(spark, data_dir, split_first=True)


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request stream, until the end of the input, with the persisted
    encoder and tuned forest (trained and published first when missing)."""
    from .streaming.feed import read_stream
    from .streaming.requests import read_scored, start_score_requests
    run = new_run_dir(spark, "stream-score")
    encoder, model = _scoring_models(spark, data_dir)
    start_score_requests(read_stream(spark, data_dir, "scoring_requests"),
                         _apps(spark, data_dir), encoder, model, f"{run}/out",
                         f"{run}/_checkpoint")
    return read_scored(spark, f"{run}/out")
