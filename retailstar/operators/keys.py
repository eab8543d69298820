"""Surrogate keys: new natural keys get fresh integers above the current maximum while
existing keys keep theirs.

Numbering must not run in a single task.  New keys are spread over hash buckets of the
natural key; each bucket is numbered by a window ordered by the natural key, and a
bucket's offset is the stored maximum plus the sizes of the buckets before it.  The
offsets come from a table with one row per bucket (plus one row carrying the stored
maximum), so its window and its broadcast are bounded by the bucket count, and the
whole numbering stays one lazy plan.  The result depends only on the set of keys, never
on partitioning or input order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY_BUCKETS = 1024


def number_new_keys(new_keys: DataFrame, nk: str, sk: str, existing: DataFrame | None = None,
                    start_after: int = 0, buckets: int = KEY_BUCKETS) -> DataFrame:
    """Give each distinct ``nk`` of ``new_keys`` a distinct integer above the largest
    ``sk`` of ``existing`` (or above ``start_after`` when there is none)."""
    bucketed = new_keys.select(nk).distinct().withColumn("_bucket", F.pmod(F.xxhash64(F.col(nk)), F.lit(buckets)))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    if existing is not None:
        base = existing.agg(F.coalesce(F.max(sk), F.lit(0)).cast("long").alias("_n")).select(F.lit(-1).cast("long").alias("_bucket"), "_n")
    else:
        base = sizes.sparkSession.range(1).select(F.lit(-1).cast("long").alias("_bucket"), F.lit(start_after).cast("long").alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (base.unionByName(sizes.select(F.col("_bucket").cast("long").alias("_bucket"), F.col("_n").cast("long")))
               .select("_bucket", F.sum("_n").over(before).alias("_offset"))
               .where(F.col("_bucket") >= 0))
    within = Window.partitionBy("_bucket").orderBy(F.asc_nulls_first(nk))
    return (bucketed.withColumn("_rn", F.row_number().over(within))
            .join(F.broadcast(offsets), "_bucket")
            .select(nk, (F.col("_offset") + F.col("_rn")).cast("long").alias(sk)))


def assign_keys(existing: DataFrame | None, incoming: DataFrame, nk: str, sk: str,
                buckets: int = KEY_BUCKETS) -> DataFrame:
    """One row per natural key in ``existing`` or ``incoming``: ``(nk, sk, is_new)``.

    ``existing`` holds ``(nk, sk)``; existing keys keep their ``sk`` exactly, new keys
    get distinct integers above the largest existing one.
    """
    incoming_keys = incoming.select(nk).where(F.col(nk).isNotNull()).distinct()
    if existing is None:
        return number_new_keys(incoming_keys, nk, sk, buckets=buckets).withColumn("is_new", F.lit(True))
    new = incoming_keys.join(existing.select(nk), nk, "left_anti")
    kept = existing.select(nk, F.col(sk).cast("long").alias(sk), F.lit(False).alias("is_new"))
    numbered = number_new_keys(new, nk, sk, existing, buckets=buckets).withColumn("is_new", F.lit(True))
    return kept.unionByName(numbered)
