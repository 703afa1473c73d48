"""The fitted feature encoder: derived columns, label-encoded categories, the
experience and occupation imputers and the ordinal encoder over the 15 model
features. Fit once on labelled applications, then apply to any table of
applications or scoring requests, in any batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import CATEGORY_COLUMNS, FEATURES
from .encoding import OrdinalEncoderModel
from .features import derive_features
from .imputation import TreeImputer

# Predictors of the two imputers inside the encoder: all model features except
# the two being imputed.
SHARED_PREDICTORS = [f for f in FEATURES if f not in ("OCCUPATION_TYPE", "EXPERIENCE_LEVEL")]

# Predictors of the label-stage imputers (application columns except ID, FLAG_MOBIL
# and the target; employment days for occupation, occupation for employment days).
OCCUPATION_PREDICTORS = [
    "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "CNT_CHILDREN", "AMT_INCOME_TOTAL",
    "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE",
    "DAYS_BIRTH", "DAYS_EMPLOYED", "FLAG_WORK_PHONE", "FLAG_PHONE", "FLAG_EMAIL",
    "CNT_FAM_MEMBERS",
]
DAYS_PREDICTORS = [c if c != "DAYS_EMPLOYED" else "OCCUPATION_TYPE" for c in OCCUPATION_PREDICTORS]


def impute_occupation(labelled: DataFrame, seed: int = 42) -> DataFrame:
    """Fill null OCCUPATION_TYPE from the other application columns (raw days)."""
    imp = TreeImputer("OCCUPATION_TYPE", OCCUPATION_PREDICTORS, CATEGORY_COLUMNS, seed=seed)
    return imp.fit(labelled).transform(labelled)


def impute_days_employed(filled: DataFrame, seed: int = 42) -> DataFrame:
    """Null the positive sentinel, then classify it among observed day values."""
    df = filled.withColumn("DAYS_EMPLOYED", F.when(F.col("DAYS_EMPLOYED") <= 0,
                                                   F.col("DAYS_EMPLOYED")))
    imp = TreeImputer("DAYS_EMPLOYED", DAYS_PREDICTORS, CATEGORY_COLUMNS + ["OCCUPATION_TYPE"],
                      seed=seed)
    return imp.fit(df).transform(df)


def impute_missing_values(labelled: DataFrame, seed: int = 42) -> DataFrame:
    """Occupation first, then employment days using the filled occupation."""
    step1 = impute_occupation(labelled, seed).persist()
    return impute_days_employed(step1, seed)


def experience_imputer(derived: DataFrame, seed: int = 42) -> TreeImputer:
    """Tree for EXPERIENCE_LEVEL from the 13 shared predictors."""
    return TreeImputer("EXPERIENCE_LEVEL", SHARED_PREDICTORS, CATEGORY_COLUMNS, seed=seed).fit(
        derived)


class FeatureEncoder:
    """derive -> impute experience -> impute occupation -> ordinal codes."""

    def __init__(self, experience: TreeImputer, occupation: TreeImputer,
                 ordinal: OrdinalEncoderModel):
        self.experience = experience
        self.occupation = occupation
        self.ordinal = ordinal

    @classmethod
    def fit(cls, applications: DataFrame, seed: int = 42) -> "FeatureEncoder":
        derived = derive_features(applications).persist()
        exp = TreeImputer("EXPERIENCE_LEVEL", SHARED_PREDICTORS, CATEGORY_COLUMNS,
                          seed=seed).fit(derived)
        step = exp.transform(derived).persist()
        occ = TreeImputer("OCCUPATION_TYPE", SHARED_PREDICTORS, CATEGORY_COLUMNS,
                          seed=seed).fit(step)
        filled = occ.transform(step)
        ordinal = OrdinalEncoderModel.fit(filled, FEATURES)
        return cls(exp, occ, ordinal)

    def fill(self, applications: DataFrame) -> DataFrame:
        """Derived columns with experience and occupation gaps filled."""
        return self.occupation.transform(self.experience.transform(derive_features(applications)))

    def transform(self, applications: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """``keep`` columns plus the 15 feature codes (double)."""
        coded = self.ordinal.transform(self.fill(applications))
        return coded.select(*(keep or []), *FEATURES)

    def save(self, path: str) -> None:
        self.experience.save(f"{path}/experience")
        self.occupation.save(f"{path}/occupation")
        self.ordinal.save(f"{path}/ordinal")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        return cls(TreeImputer.load(spark, f"{path}/experience"),
                   TreeImputer.load(spark, f"{path}/occupation"),
                   OrdinalEncoderModel.load(spark, f"{path}/ordinal"))
