"""Data-quality and profiling reports over the history feed and applications.

Every report is an aggregation. Where groups are about as many as rows, the rows are
dealt over more tasks as tables grow; otherwise repeats and a pooled hot account collapse
inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.features import CHILDREN_CAP, FAMILY_CAP, is_parseable_flag
from ..functions.risk import (OVERDUE_STATUSES, is_late, is_valid_status,
                              report_delay_seconds)
from ..sources.schemas import APPLICATION_NAMES, CATEGORY_COLUMNS
from .ranking import dealt

CREDIT_COLUMNS = ["ID", "MONTHS_BALANCE", "STATUS", "REPORTED_AT"]


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def account_summary(credit: DataFrame) -> DataFrame:
    """Per-ID profile of reported months (MONTHS_BALANCE <= 0)."""
    s = F.col("STATUS")
    overdue = F.coalesce(s.isin(OVERDUE_STATUSES), F.lit(False))
    # Two-level aggregation: first per (ID, month), which spreads a hot account
    # over its months, then per ID. The worst status is
    # kept as its character code, so both levels stay hash aggregations.
    per_month = (dealt(credit.where(F.col("MONTHS_BALANCE") <= 0), credit.count(), "ID", "MONTHS_BALANCE")
                 .groupBy("ID", "MONTHS_BALANCE")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.max(F.when(overdue, F.ascii(s))).alias("worst"),
                      _count_if(~is_valid_status(s)).alias("bad")))
    return per_month.groupBy("ID").agg(
        F.min("MONTHS_BALANCE").alias("first_month"),
        F.max("MONTHS_BALANCE").alias("last_month"),
        F.sum("n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_months"),
        F.coalesce(F.expr("chr(max(worst))"), F.lit("0")).alias("worst_status"),
        F.count("worst").cast("long").alias("n_overdue_months"),
        F.sum("bad").cast("long").alias("n_invalid_status"),
    )


def status_mix_by_month(credit: DataFrame) -> DataFrame:
    """Rows and distinct IDs per (month, status), with the status's share of the month."""
    cells = credit.groupBy("MONTHS_BALANCE", "STATUS").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("ID").alias("n_ids"),
    )
    month = Window.partitionBy("MONTHS_BALANCE")
    return cells.select(
        "MONTHS_BALANCE", "STATUS", "n_rows", "n_ids",
        (F.col("n_rows") / F.sum("n_rows").over(month)).alias("share"),
    )


def late_reports_by_month(credit: DataFrame) -> DataFrame:
    """Per reported month: rows, late rows, the largest delay in days, late share."""
    delay_days = report_delay_seconds() / F.lit(86400.0)
    return (credit.where(F.col("MONTHS_BALANCE") <= 0)
            .groupBy("MONTHS_BALANCE")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 _count_if(is_late()).alias("n_late"),
                 F.max(delay_days).alias("max_delay_days"))
            .withColumn("share_late", F.col("n_late") / F.col("n_rows")))


def credit_quality_report(credit: DataFrame, applications: DataFrame) -> DataFrame:
    """One row per data-quality check, counting history rows."""
    simple = credit.agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(~is_valid_status()).alias("invalid_status"),
        _count_if(F.col("MONTHS_BALANCE") > 0).alias("invalid_month"),
        _count_if(is_late()).alias("late"),
    )
    # Rows meet once, by account and month; all counts of copies follow from there.
    month = ["ID", "MONTHS_BALANCE"]
    months = (dealt(credit.select(*CREDIT_COLUMNS), credit.count(), *month)
              .groupBy(*CREDIT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*month, "STATUS").agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("more"))
              .groupBy(*month).agg(F.sum("n").alias("n"), F.sum("more").alias("more"), F.count(F.lit(1)).alias("statuses")))
    copies = months.agg(F.sum("more").cast("long").alias("exact_repeat"),
                        F.sum(F.when(F.col("statuses") > 1, F.col("n"))).cast("long").alias("conflicting_month"))
    # Orphans: aggregate history per ID first, then anti-join the (much smaller)
    # per-ID counts against application IDs.
    per_id = months.groupBy("ID").agg(F.sum("n").alias("n"))
    app_ids = applications.select("ID").where(F.col("ID").isNotNull()).distinct()
    orphans = (per_id.join(app_ids, "ID", "left_anti")
               .agg(F.sum("n").cast("long").alias("orphan")))

    def rows(df: DataFrame, names: list[str]) -> DataFrame:
        stack = ", ".join(f"'{n}', `{n}`" for n in names)
        return df.selectExpr(f"stack({len(names)}, {stack}) AS (check, n_rows)")

    out = (rows(simple, ["total", "invalid_status", "invalid_month", "late"])
           .unionByName(rows(copies, ["exact_repeat", "conflicting_month"]))
           .unionByName(rows(orphans, ["orphan"])))
    return out.select("check", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"))


def unmatched_ids(applications: DataFrame, credit: DataFrame) -> DataFrame:
    """IDs present in exactly one of the two tables, with their row count there."""
    a = applications.where(F.col("ID").isNotNull()).groupBy("ID").agg(F.count(F.lit(1)).alias("na"))
    c = credit.where(F.col("ID").isNotNull()).groupBy("ID").agg(F.count(F.lit(1)).alias("nc"))
    both = a.join(c, "ID", "full_outer")
    return (both.where(F.col("na").isNull() | F.col("nc").isNull())
            .select("ID",
                    F.when(F.col("nc").isNull(), "application_only").otherwise("history_only")
                    .alias("side"),
                    F.coalesce("na", "nc").cast("long").alias("n_rows")))


def duplicate_applicants(applications: DataFrame) -> DataFrame:
    """IDs on more than one application row, and whether those rows differ."""
    distinct_rows = (applications.groupBy(*APPLICATION_NAMES)
                     .agg(F.count(F.lit(1)).alias("n")))
    return (distinct_rows.groupBy("ID")
            .agg(F.sum("n").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).cast("long").alias("n_distinct_rows"))
            .where(F.col("n_rows") > 1)
            .withColumn("conflicting", F.col("n_distinct_rows") > 1))


def missing_value_report(applications: DataFrame) -> DataFrame:
    """Nulls, the unknown-employment sentinel and counts above caps, per column."""
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in APPLICATION_NAMES:
        aggs.append(_count_if(F.col(c).isNull()).alias(f"null__{c}"))
    aggs.append(_count_if(F.col("DAYS_EMPLOYED") > 0).alias("sentinel__DAYS_EMPLOYED"))
    aggs.append(_count_if(F.col("CNT_CHILDREN") > CHILDREN_CAP).alias("cap__CNT_CHILDREN"))
    aggs.append(_count_if(F.col("CNT_FAM_MEMBERS") > FAMILY_CAP).alias("cap__CNT_FAM_MEMBERS"))
    one = applications.agg(*aggs)
    parts = []
    for c in APPLICATION_NAMES:
        sent = f"`sentinel__{c}`" if c == "DAYS_EMPLOYED" else "0L"
        cap = f"`cap__{c}`" if c in ("CNT_CHILDREN", "CNT_FAM_MEMBERS") else "0L"
        parts.append(f"'{c}', n_rows, `null__{c}`, {sent}, {cap}")
    return one.selectExpr(
        f"stack({len(APPLICATION_NAMES)}, {', '.join(parts)}) "
        "AS (column_name, n_rows, n_null, n_sentinel, n_over_cap)")


def validate_scoring_requests(requests: DataFrame, applications: DataFrame) -> DataFrame:
    """Per distinct request: copies, unparseable flags, categories unseen in
    applications, and whether the request can be scored."""
    flags = ["FLAG_WORK_PHONE", "FLAG_PHONE", "FLAG_EMAIL"]
    bad_flag = None
    for c in flags:
        cond = ~is_parseable_flag(c)
        bad_flag = cond if bad_flag is None else (bad_flag | cond)
    per_request = (requests.where(F.col("REQUEST_ID").isNotNull())
                   .groupBy("REQUEST_ID")
                   .agg(F.count(F.lit(1)).alias("n_copies"),
                        F.max(bad_flag).alias("bad_flag"),
                        *[F.first(c, ignorenulls=False).alias(c) for c in CATEGORY_COLUMNS]))
    # Long form of the request's category values, matched against the
    # vocabulary of each application column (a small aggregated table).
    stack = ", ".join(f"'{c}', `{c}`" for c in CATEGORY_COLUMNS)
    req_long = per_request.selectExpr(
        "REQUEST_ID", f"stack({len(CATEGORY_COLUMNS)}, {stack}) AS (column_name, value)")
    vocab = (applications.selectExpr(
        f"stack({len(CATEGORY_COLUMNS)}, {stack}) AS (column_name, value)")
        .where(F.col("value").isNotNull()).distinct()
        .withColumn("seen", F.lit(True)))
    unseen = (req_long.join(vocab, ["column_name", "value"], "left")
              .groupBy("REQUEST_ID")
              .agg(F.max(F.col("seen").isNull()).alias("unseen_category")))
    return (per_request.select("REQUEST_ID", "n_copies", "bad_flag")
            .join(unseen, "REQUEST_ID", "inner")
            .withColumn("valid", ~F.col("bad_flag") & ~F.col("unseen_category")))


def approx_active_accounts_by_month(credit: DataFrame, rsd: float = 0.01,
                                    exact_below: int = 1000) -> DataFrame:
    """Rows and approximate distinct IDs per month among months with a loan.

    Distinct IDs come from a HyperLogLog++ sketch (relative standard deviation
    ``rsd``). Months whose estimate is small (below 1.5 x ``exact_below``) are
    recounted exactly, so small counts are never approximate; that recount only
    touches those months.
    """
    active = credit.where((F.col("MONTHS_BALANCE") <= 0) & F.col("STATUS").isNotNull()
                          & (F.col("STATUS") != "X")).select("ID", "MONTHS_BALANCE")
    approx = active.groupBy("MONTHS_BALANCE").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("ID", rsd).alias("approx_ids"))
    small = approx.where(F.col("approx_ids") < int(1.5 * exact_below)).select("MONTHS_BALANCE")
    exact = (active.join(small, "MONTHS_BALANCE", "left_semi")
             .groupBy("MONTHS_BALANCE", "ID").agg(F.lit(1).alias("one"))
             .groupBy("MONTHS_BALANCE").agg(F.count(F.lit(1)).alias("exact_ids")))
    return (approx.join(exact, "MONTHS_BALANCE", "left")
            .select("MONTHS_BALANCE", "n_rows",
                    F.coalesce("exact_ids", "approx_ids").cast("long").alias("approx_ids")))
