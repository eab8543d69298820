"""Text clean-up expressions for catalogue attributes and natural keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARTICLE_KEY_WIDTH = 10
# A run of letters or digits, or a run of anything else.
WORD_RUNS = r"([\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+)"
WORD_RUN = r"^[\p{L}\p{Nd}]"
# Leading run of ASCII capitals: the main tone of an upper-cased colour name.
LEADING_CAPITALS = r"^[A-Z]+"
# Anything that is not an ASCII letter, ASCII digit or whitespace.
DEPARTMENT_JUNK = r"[^a-zA-Z0-9\s]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(s) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs stay."""
    return F.trim(_col(s))


def upper_trimmed(s) -> Column:
    return F.upper(trim_spaces(s))


def padded_article_key(article_id, width: int = ARTICLE_KEY_WIDTH) -> Column:
    """Decimal digits of the id, left-padded with zeros to ``width``; longer ids stay whole."""
    digits = _col(article_id).cast("string")
    return F.when(F.length(digits) < width, F.lpad(digits, width, "0")).otherwise(digits)


def title_case(s) -> Column:
    """Capitalise every maximal run of letters or digits and lower-case the rest of the run.

    Any other character starts a new word, so ``t-shirt`` becomes ``T-Shirt`` and
    ``men's top`` becomes ``Men'S Top`` (unlike ``initcap``, which splits on spaces only).
    """
    runs = F.regexp_extract_all(_col(s), F.lit(WORD_RUNS), 1)
    cased = F.transform(
        runs,
        lambda r: F.when(r.rlike(WORD_RUN),
                         F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
        .otherwise(r))
    return F.when(_col(s).isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))


def main_tone(colour) -> Column:
    """Leading run of A-Z of the upper-cased colour name, or null when it does not start
    with such a letter (a leading space, digit or accented letter gives null)."""
    return F.regexp_substr(F.upper(_col(colour)), F.lit(LEADING_CAPITALS))


def clean_department(department) -> Column:
    """Department name without any character other than ASCII letters, digits and whitespace."""
    return F.regexp_replace(_col(department), DEPARTMENT_JUNK, "")
