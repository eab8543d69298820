"""Money expressions: exact six-place prices and growth percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailstar.schemas import GROWTH_TYPE, PRICE_TYPE


def to_price(price, wide: bool = False) -> Column:
    """A raw double price as an exact decimal with six places, rounded half away from zero.

    ``wide`` keeps out-of-range prices (up to 10^32) so audits can count them instead of
    failing on overflow; the stored type is ``decimal(10,6)``.
    """
    p = F.col(price) if isinstance(price, str) else price
    if wide:
        return p.try_cast("decimal(38,6)")
    return p.cast(PRICE_TYPE)


def growth_pct(current, previous, to=GROWTH_TYPE) -> Column:
    """``(current - previous) / previous * 100`` rounded to two places half away from zero;
    null when ``previous`` is null or zero."""
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    ratio = (cur - prev) / F.nullif(prev, F.lit(0))
    return F.round(ratio * 100, 2).cast(to)
