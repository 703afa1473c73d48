"""Column expressions that derive model inputs from application fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Employment bands over whole years employed, right-closed: (0,5], (5,10], (10,20], (20,inf).
EXPERIENCE_BANDS = [
    (5, "Low Experience"),
    (10, "Medium Experience"),
    (20, "High Experience"),
    (None, "Very High Experience"),
]
EXPERIENCE_LEVELS = [label for _, label in EXPERIENCE_BANDS]

FAMILY_CAP = 6
CHILDREN_CAP = 5

# Text flag values read as 1 and as 0; anything else is unparseable.
FLAG_TRUE = ["Y", "y", "1"]
FLAG_FALSE = ["N", "0"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_invalid_days(days="DAYS_EMPLOYED") -> Column:
    """Positive day counts mean 'unknown' (365243): null them; 0 stays 0."""
    d = _col(days)
    return F.when(d <= 0, d)


def age_years(days_birth="DAYS_BIRTH") -> Column:
    """Whole years of age, ``floor(-DAYS_BIRTH / 365)``."""
    return F.floor(-_col(days_birth) / F.lit(365)).cast("int")


def experience_band(days_employed="DAYS_EMPLOYED") -> Column:
    """Band of ``floor(-days / 365)``; null for year 0 or unknown employment."""
    d = _col(days_employed)
    years = F.floor(-d / F.lit(365))
    expr = None
    low = 0
    for upper, label in EXPERIENCE_BANDS:
        cond = years > low if upper is None else (years > low) & (years <= upper)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
        low = upper if upper is not None else low
    return expr


def cap_count(c, cap) -> Column:
    """Values above ``cap`` become ``cap``; nulls stay null (unlike ``least``)."""
    x = _col(c)
    return F.when(x > cap, F.lit(cap)).otherwise(x)


def parse_flag(c) -> Column:
    """'Y', 'y', '1' -> 1; 'N', '0' -> 0; anything else or null -> null."""
    x = _col(c)
    return (F.when(x.isin(FLAG_TRUE), F.lit(1))
            .when(x.isin(FLAG_FALSE), F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def is_parseable_flag(c) -> Column:
    x = _col(c)
    return F.coalesce(x.isin(FLAG_TRUE + FLAG_FALSE), F.lit(False))
