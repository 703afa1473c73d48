"""Validated ingestion: split a source into accepted rows and a quarantine
table that records why each rejected row was rejected.

Both outputs are written into new folders; together they hold every input row
(applications) or every distinct input row (history feed) exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.risk import is_valid_status
from .schemas import APPLICATION_NAMES, CATEGORY_COLUMNS

CREDIT_COLUMNS = ["ID", "MONTHS_BALANCE", "STATUS", "REPORTED_AT"]


def _reasons(checks: list[tuple[Column, str]]) -> Column:
    """Comma-separated names of the failed checks ('' when all pass)."""
    return F.concat_ws(", ", *[F.when(~ok, F.lit(name)) for ok, name in checks])


def application_checks() -> list[tuple[Column, str]]:
    checks = [(F.col("ID").isNotNull(), "null ID")]
    checks += [(F.col(c).isNotNull(), f"null {c}") for c in CATEGORY_COLUMNS]
    for c in ("FLAG_OWN_CAR", "FLAG_OWN_REALTY"):
        checks.append((F.coalesce(F.col(c).isin("Y", "N"), F.lit(True)), f"{c} not Y/N"))
    return checks


def credit_checks() -> list[tuple[Column, str]]:
    return [
        (F.col("ID").isNotNull(), "null ID"),
        (F.col("MONTHS_BALANCE").isNotNull(), "null MONTHS_BALANCE"),
        (F.coalesce(F.col("MONTHS_BALANCE") <= 0, F.lit(True)), "MONTHS_BALANCE > 0"),
        (is_valid_status("STATUS"), "invalid STATUS"),
    ]


def with_reason(df: DataFrame, checks: list[tuple[Column, str]]) -> DataFrame:
    return df.withColumn("reason", _reasons(checks))


def split_applications(applications: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows unchanged, invalid rows with ``reason``); no row is dropped."""
    tagged = with_reason(applications.select(*APPLICATION_NAMES), application_checks())
    valid = tagged.where(F.col("reason") == "").drop("reason")
    invalid = tagged.where(F.col("reason") != "")
    return valid, invalid


def split_credit_records(credit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct valid rows, distinct invalid rows with ``reason``).

    Exact re-sent repeats collapse to one row; rows that differ in STATUS or
    REPORTED_AT for the same account-month are all kept.
    """
    distinct = credit.select(*CREDIT_COLUMNS).dropDuplicates()
    tagged = with_reason(distinct, credit_checks())
    valid = tagged.where(F.col("reason") == "").drop("reason")
    invalid = tagged.where(F.col("reason") != "")
    return valid, invalid


def write_split(valid: DataFrame, invalid: DataFrame, table_dir: str,
                quarantine_dir: str) -> DataFrame:
    """Write both outputs (Parquet) and return the accepted table read back."""
    valid.write.parquet(table_dir)
    invalid.write.parquet(quarantine_dir)
    return valid.sparkSession.read.parquet(table_dir)
