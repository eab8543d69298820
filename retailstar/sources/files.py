"""Keyword file selection: pick a landing folder's data file for a keyword.

A file qualifies when its lower-cased base name contains the keyword, its base name
ends with ``.csv`` or ``.parquet`` (case-sensitive) and the lower-cased base name does
not contain ``sample_submission``.  Among qualifying files of a folder the smallest
name in code-point order wins, so the choice does not depend on listing order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import storage

DATA_SUFFIXES = (".csv", ".parquet")
SKIPPED_MARKER = "sample_submission"


def qualifies(base_name: Column, keyword: str) -> Column:
    lowered = F.lower(base_name)
    suffix_ok = None
    for suffix in DATA_SUFFIXES:
        cond = base_name.endswith(suffix)
        suffix_ok = cond if suffix_ok is None else (suffix_ok | cond)
    return lowered.contains(keyword.lower()) & suffix_ok & ~lowered.contains(SKIPPED_MARKER)


def split_path(path: Column) -> tuple[Column, Column]:
    """(folder, base name) of a slash-separated path; the folder excludes the last slash."""
    folder = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    base = F.regexp_extract(path, r"([^/]*)$", 1)
    return folder, base


def select_files(file_names: DataFrame, keyword: str, name_col: str = "file_name") -> DataFrame:
    """One row per folder holding any file: ``chosen`` is the folder's file for the
    keyword, or null when none qualifies.  Input: any rows carrying a file name, such as
    one row per text line; ``min`` is idempotent, so repeats need no ``distinct`` and the
    partial aggregate collapses each file before the shuffle."""
    folder, base = split_path(F.col(name_col))
    tagged = file_names.select(folder.alias("folder"), F.col(name_col).alias("file_name"),
                               qualifies(base, keyword).alias("ok"))
    return (tagged.groupBy("folder")
            .agg(F.min(F.when(F.col("ok"), F.col("file_name"))).alias("chosen")))


def list_files(spark: SparkSession, directory: str) -> list[str]:
    """Names of the files directly inside ``directory`` (not recursive), via the
    cluster's Hadoop file system; only metadata crosses to the driver."""
    return storage.list_names(spark, directory)


def pick_file(spark: SparkSession, directory: str, keyword: str) -> str:
    """Path of ``directory``'s data file for ``keyword``; raises when there is none."""
    for name in list_files(spark, directory):
        lowered = name.lower()
        if keyword.lower() in lowered and name.endswith(DATA_SUFFIXES) and SKIPPED_MARKER not in lowered:
            return f"{directory.rstrip('/')}/{name}"
    raise FileNotFoundError(f"no data file for keyword {keyword!r} in {directory}")
