"""Calendar expressions: integer date key, month bucket and season label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season labels by month, as the business names them: spring (March to May),
# summer (June to August), autumn (September to November); every other month is winter.
SEASON_LABELS = {
    "spring": "Primavera",
    "summer": "Verano",
    "autumn": "Otoño",
    "winter": "Invierno",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d) -> Column:
    """``yyyyMMdd`` as an integer, computed arithmetically (no string formatting)."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(d) -> Column:
    """First day of the date's month, as a DATE (not a session-zone timestamp)."""
    return F.trunc(_col(d), "month")


def season(month, labels: dict | None = None) -> Column:
    """Season label from a month number 1-12."""
    lab = dict(SEASON_LABELS, **(labels or {}))
    m = _col(month)
    return (F.when(m.isin(3, 4, 5), F.lit(lab["spring"]))
            .when(m.isin(6, 7, 8), F.lit(lab["summer"]))
            .when(m.isin(9, 10, 11), F.lit(lab["autumn"]))
            .otherwise(F.lit(lab["winter"])))
