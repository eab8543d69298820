"""Customer expressions: generation cohort from age and the stored integer age."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generation cohorts by age in years, first match wins: under 25, up to 40,
# up to 59, everyone else (a missing age also lands in the last cohort).
COHORT_BANDS = [
    ("Gen Z", "lt", 25),
    ("Millennial", "le", 40),
    ("Gen X", "le", 59),
]
DEFAULT_COHORT = "Boomer"


def generation_cohort(age) -> Column:
    """Cohort from the unrounded (already filled) age."""
    a = F.col(age) if isinstance(age, str) else age
    expr = None
    for label, op, bound in COHORT_BANDS:
        cond = a < bound if op == "lt" else a <= bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(DEFAULT_COHORT))


def stored_age(age) -> Column:
    """Integer age as the warehouse stores it: rounded half to even (40.5 -> 40, 41.5 -> 42)."""
    a = F.col(age) if isinstance(age, str) else age
    return F.bround(a, 0).cast("int")
