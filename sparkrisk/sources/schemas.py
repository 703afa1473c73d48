"""Declared schemas of the four source tables and named column groups."""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of one application form, as the source files store it.
APPLICATION_COLUMNS = [
    ("ID", T.LongType()),
    ("CODE_GENDER", T.StringType()),
    ("FLAG_OWN_CAR", T.StringType()),
    ("FLAG_OWN_REALTY", T.StringType()),
    ("CNT_CHILDREN", T.IntegerType()),
    ("AMT_INCOME_TOTAL", T.DoubleType()),
    ("NAME_INCOME_TYPE", T.StringType()),
    ("NAME_EDUCATION_TYPE", T.StringType()),
    ("NAME_FAMILY_STATUS", T.StringType()),
    ("NAME_HOUSING_TYPE", T.StringType()),
    ("DAYS_BIRTH", T.IntegerType()),
    ("DAYS_EMPLOYED", T.IntegerType()),
    ("FLAG_MOBIL", T.IntegerType()),
    ("FLAG_WORK_PHONE", T.IntegerType()),
    ("FLAG_PHONE", T.IntegerType()),
    ("FLAG_EMAIL", T.IntegerType()),
    ("OCCUPATION_TYPE", T.StringType()),
    ("CNT_FAM_MEMBERS", T.DoubleType()),
]

APPLICATION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in APPLICATION_COLUMNS])
APPLICATION_NAMES = [n for n, _ in APPLICATION_COLUMNS]

CREDIT_SCHEMA = T.StructType([
    T.StructField("ID", T.LongType(), True),
    T.StructField("MONTHS_BALANCE", T.IntegerType(), True),
    T.StructField("STATUS", T.StringType(), True),
    T.StructField("REPORTED_AT", T.TimestampType(), True),
])

# Scoring requests carry the 17 application columns after the request fields;
# the three contact flags arrive as text (Y/N) instead of integers.
_TEXT_FLAGS = {"FLAG_WORK_PHONE", "FLAG_PHONE", "FLAG_EMAIL"}
REQUEST_SCHEMA = T.StructType(
    [T.StructField("REQUEST_ID", T.LongType(), True),
     T.StructField("REQUESTED_AT", T.TimestampType(), True)]
    + [T.StructField(n, T.StringType() if n in _TEXT_FLAGS else t, True)
       for n, t in APPLICATION_COLUMNS]
)

SCORE_LOG_SCHEMA = T.StructType([
    T.StructField("ID", T.LongType(), True),
    T.StructField("MODEL", T.StringType(), True),
    T.StructField("SCORED_AT", T.TimestampType(), True),
    T.StructField("P_HIGH", T.DoubleType(), True),
    T.StructField("P_MEDIUM", T.DoubleType(), True),
    T.StructField("P_NO_RISK", T.DoubleType(), True),
    T.StructField("PREDICTED_LEVEL", T.StringType(), True),
])

SCHEMAS = {
    "application_record": APPLICATION_SCHEMA,
    "credit_record": CREDIT_SCHEMA,
    "scoring_requests": REQUEST_SCHEMA,
    "score_log": SCORE_LOG_SCHEMA,
}

# The seven category columns that are label-encoded for the imputers and the
# feature pipeline.
CATEGORY_COLUMNS = [
    "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_INCOME_TYPE",
    "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE",
]

# The 15 model features, in the order the fitted encoder reports them.
FEATURES = [
    "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "CNT_CHILDREN",
    "AMT_INCOME_TOTAL", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "FLAG_WORK_PHONE", "FLAG_EMAIL",
    "OCCUPATION_TYPE", "CNT_FAM_MEMBERS", "AGE", "EXPERIENCE_LEVEL",
]

# Risk levels in class-id order (sorted by name): High 0, Medium 1, No Risk 2.
RISK_LEVELS = ["High Risk", "Medium Risk", "No Risk"]
