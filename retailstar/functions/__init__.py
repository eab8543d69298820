"""Column expressions shared by the load jobs and the reports.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so it
runs inside whole-stage code generation; no Python runs per row.
"""

from retailstar.functions.calendar import date_key, month_start, season
from retailstar.functions.customer import generation_cohort, stored_age
from retailstar.functions.money import growth_pct, to_price
from retailstar.functions.text import (
    clean_department,
    main_tone,
    padded_article_key,
    title_case,
    trim_spaces,
    upper_trimmed,
)

__all__ = [
    "date_key", "month_start", "season",
    "generation_cohort", "stored_age",
    "growth_pct", "to_price",
    "clean_department", "main_tone", "padded_article_key", "title_case", "trim_spaces",
    "upper_trimmed",
]
