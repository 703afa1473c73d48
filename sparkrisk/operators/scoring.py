"""Bulk scoring of new applicants with the fitted encoder and a fitted model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import distinct_requests, parse_request_flags
from .learners import Fitted
from .pipeline import FeatureEncoder
from .quality import validate_scoring_requests

KEEP = ["REQUEST_ID", "REQUESTED_AT", "ID"]


def score_requests(requests: DataFrame, applications: DataFrame, encoder: FeatureEncoder,
                   model: Fitted) -> tuple[DataFrame, DataFrame]:
    """(scored valid requests, rejected requests with a reason).

    Requests are de-duplicated by REQUEST_ID, checked against the application
    vocabulary, derived and encoded with the fitted encoder (gaps in band and
    occupation filled by its trees, unseen or missing numbers coded -1) and
    scored. Every step is row-wise after the check, so any batch split gives
    the same rows.
    """
    checks = validate_scoring_requests(requests, applications)
    reason = F.concat_ws(", ", F.when(F.col("bad_flag"), F.lit("unparseable flag")),
                         F.when(F.col("unseen_category"), F.lit("unseen category")))
    rejected = checks.where(~F.col("valid")).withColumn("reason", reason)
    valid_ids = checks.where(F.col("valid")).select("REQUEST_ID")
    reqs = parse_request_flags(distinct_requests(requests)).join(valid_ids, "REQUEST_ID",
                                                                 "left_semi")
    coded = encoder.transform(reqs, keep=KEEP)
    pred = model.predict(coded)
    scored = pred.select(*KEEP, F.col("prediction").alias("risk_level"),
                         "p_high", "p_medium", "p_no_risk")
    return scored, rejected
