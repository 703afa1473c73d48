"""Column expressions: JVM-side, codegen-friendly building blocks."""

from .features import (CHILDREN_CAP, EXPERIENCE_LEVELS, FAMILY_CAP, age_years, cap_count,
                       experience_band, is_parseable_flag, null_invalid_days, parse_flag)
from .risk import (STATUS_WEIGHTS, VALID_STATUSES, is_late, is_valid_status, month_end,
                   monthly_risk, recency_weight, report_delay_seconds, risk_band, status_weight, utc_date)

__all__ = [
    "CHILDREN_CAP", "EXPERIENCE_LEVELS", "FAMILY_CAP", "STATUS_WEIGHTS", "VALID_STATUSES",
    "age_years", "cap_count", "experience_band", "is_late", "is_parseable_flag", "is_valid_status",
    "month_end", "monthly_risk", "null_invalid_days", "parse_flag", "recency_weight",
    "report_delay_seconds", "risk_band", "status_weight", "utc_date",
]
