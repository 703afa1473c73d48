"""Column expressions for repayment-history risk."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weight of each repayment status code; any other code (including '4') has no
# weight and is skipped by the per-ID sum.
STATUS_WEIGHTS = {"0": 0, "1": 1, "2": 2, "3": 3, "5": 5, "C": 0, "X": 1}

# Every status code the bureau feed may legitimately send.
VALID_STATUSES = ["0", "1", "2", "3", "4", "5", "C", "X"]
OVERDUE_STATUSES = ["1", "2", "3", "4", "5"]

# Risk bands: a score up to and including the edge belongs to the lower band.
NO_RISK_MAX = 1.5
MEDIUM_RISK_MAX = 3.5

# Month 0 is December 2026; a month ends at 00:00 UTC on the first day of the next.
LATEST_MONTH_END = datetime.date(2027, 1, 1)
LATE_AFTER_DAYS = 30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recency_weight(months_balance="MONTHS_BALANCE") -> Column:
    """``1 / (1 - month)``: 1, 1/2, 1/3, ... going back; null for month 1."""
    m = _col(months_balance)
    return F.try_divide(F.lit(1.0), (F.lit(1) - m).cast("double"))


def status_weight(status="STATUS", weights: dict | None = None) -> Column:
    """Weight of a status code; null for codes without a weight (exact match)."""
    s = _col(status)
    expr = None
    for code, w in (weights or STATUS_WEIGHTS).items():
        expr = (F.when(s == code, F.lit(float(w))) if expr is None
                else expr.when(s == code, F.lit(float(w))))
    return expr.otherwise(F.lit(None).cast("double"))


def monthly_risk(months_balance="MONTHS_BALANCE", status="STATUS") -> Column:
    """Status weight times recency weight; null when either is null."""
    return status_weight(status) * recency_weight(months_balance)


def risk_band(score="risk_score", no_risk_max: float = NO_RISK_MAX,
              medium_max: float = MEDIUM_RISK_MAX) -> Column:
    """Right-closed bands: <= 1.5 No Risk, <= 3.5 Medium Risk, else High Risk."""
    s = _col(score)
    return (F.when(s <= no_risk_max, "No Risk")
            .when(s <= medium_max, "Medium Risk")
            .when(s.isNotNull(), "High Risk"))


def is_valid_status(status="STATUS") -> Column:
    """True when the code is exactly one of the eight feed codes (never null)."""
    s = _col(status)
    return F.coalesce(s.isin(VALID_STATUSES), F.lit(False))


def month_end(months_balance="MONTHS_BALANCE") -> Column:
    """Date (UTC midnight) at which month ``m`` ends: 2027-01-01 plus ``m`` months."""
    return F.add_months(F.lit(LATEST_MONTH_END), _col(months_balance))


def report_delay_seconds(months_balance="MONTHS_BALANCE", reported_at="REPORTED_AT") -> Column:
    """Seconds (with fraction) between a month's end and when its row arrived.

    Computed on epoch values, so it does not depend on the session time zone.
    """
    ts = _col(reported_at)
    end_us = F.unix_date(month_end(months_balance)).cast("long") * F.lit(86_400_000_000)
    return (F.unix_micros(ts) - end_us) / F.lit(1e6)


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def is_late(months_balance="MONTHS_BALANCE", reported_at="REPORTED_AT",
            days: int = LATE_AFTER_DAYS) -> Column:
    """A reported month (<= 0) whose row arrived more than ``days`` after month end."""
    m = _col(months_balance)
    late = report_delay_seconds(months_balance, reported_at) > F.lit(days * 86400.0)
    return F.coalesce((m <= 0) & late, F.lit(False))
