"""Feature derivation for applications and scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.features import (CHILDREN_CAP, FAMILY_CAP, age_years, cap_count,
                                  experience_band, null_invalid_days, parse_flag)
from ..sources.schemas import APPLICATION_NAMES

TEXT_FLAGS = ["FLAG_WORK_PHONE", "FLAG_PHONE", "FLAG_EMAIL"]


def clean_days_employed(applications: DataFrame) -> DataFrame:
    """ID, the raw employment days and the cleaned value (positive -> null)."""
    return applications.select(
        "ID",
        F.col("DAYS_EMPLOYED").alias("DAYS_EMPLOYED_RAW"),
        null_invalid_days("DAYS_EMPLOYED").alias("DAYS_EMPLOYED"),
    )


def derive_features(df: DataFrame, family_cap: int = FAMILY_CAP,
                    children_cap: int = CHILDREN_CAP) -> DataFrame:
    """Mark unknown employment, cap counts, add AGE and EXPERIENCE_LEVEL.

    All other columns pass through unchanged and in place; the two new columns
    are appended at the end. A stateless projection that fuses into the scan's
    whole-stage-codegen span.
    """
    replaced = {
        "DAYS_EMPLOYED": null_invalid_days("DAYS_EMPLOYED"),
        "CNT_FAM_MEMBERS": cap_count("CNT_FAM_MEMBERS", float(family_cap)),
        "CNT_CHILDREN": cap_count("CNT_CHILDREN", children_cap),
    }
    cols = [replaced[c].alias(c) if c in replaced else F.col(c) for c in df.columns]
    return df.select(
        *cols,
        age_years("DAYS_BIRTH").alias("AGE"),
        experience_band(null_invalid_days("DAYS_EMPLOYED")).alias("EXPERIENCE_LEVEL"),
    )


def engineer_features(applications: DataFrame) -> DataFrame:
    """The 18 application columns, cleaned and capped, plus AGE and EXPERIENCE_LEVEL."""
    return derive_features(applications.select(*APPLICATION_NAMES))


def parse_request_flags(requests: DataFrame) -> DataFrame:
    """Turn the text contact flags of scoring requests into 0/1 integers."""
    cols = [parse_flag(c).alias(c) if c in TEXT_FLAGS else F.col(c) for c in requests.columns]
    return requests.select(*cols)


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per REQUEST_ID; retries are identical copies, so any one is kept."""
    return requests.where(F.col("REQUEST_ID").isNotNull()).dropDuplicates(["REQUEST_ID"])


def request_features(requests: DataFrame) -> DataFrame:
    """Model inputs for scoring requests: one row per request, flags parsed,
    employment cleaned, counts capped, AGE and EXPERIENCE_LEVEL added."""
    return derive_features(parse_request_flags(distinct_requests(requests)))
