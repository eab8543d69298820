"""Dimension merges.

* ``insert_if_absent``: unseen natural keys are added, stored rows never change
  (date and channel dimensions).
* ``type1_upsert``: new keys are inserted; matching keys keep their surrogate key and
  take every incoming attribute, nulls included; nothing is deleted (customer and
  article dimensions).

Both return the complete merged table; the caller writes it to a new location (a Parquet
path cannot be overwritten while it is being read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.operators.dimensions import DuplicateKeyError
from retailstar.operators.keys import number_new_keys


def insert_if_absent(existing: DataFrame | None, incoming: DataFrame, nk: str,
                     sk: str | None = None) -> DataFrame:
    """Stored rows stay as they are; incoming rows with an unseen ``nk`` are added once.

    When ``sk`` is given and is not the natural key itself, added rows get fresh
    surrogate keys above the stored maximum.  Repeated incoming rows count once.
    """
    # A null key is kept (and keyed) so the not-null audit of the load can reject it.
    rows = incoming.distinct().dropDuplicates([nk])
    if existing is not None:
        rows = rows.join(existing.select(nk), nk, "left_anti")
    if sk is not None and sk != nk:
        keys = number_new_keys(rows.select(nk), nk, sk, existing).withColumnRenamed(nk, "_nk")
        rows = rows.drop(sk) if sk in rows.columns else rows
        rows = rows.join(keys, rows[nk].eqNullSafe(keys["_nk"])).drop("_nk")
    if existing is None:
        return rows
    return existing.unionByName(rows.select(*existing.columns))


def check_incoming_unique(incoming: DataFrame, nk: str) -> DataFrame:
    """Exact repeats count once; one key with two different rows fails the merge."""
    rows = incoming.distinct()
    repeated = rows.groupBy(nk).count().where(F.col("count") > 1).limit(3).collect()
    if repeated:
        raise DuplicateKeyError(f"incoming rows disagree for {nk} {[r[nk] for r in repeated]}")
    return rows


def type1_upsert(existing: DataFrame | None, incoming: DataFrame, nk: str, sk: str,
                 attributes: list[str], check: bool = True) -> DataFrame:
    """Merged dimension with columns ``[sk, nk] + attributes``.

    With ``check`` exact repeats of an incoming row count once and a key with two
    different rows raises at once.  Without it incoming rows pass unchanged, so any
    repeated key shows up as a repeated key of the merged table, which the load's
    uniqueness audit rejects before anything becomes visible.
    """
    rows = check_incoming_unique(incoming.select(nk, *attributes), nk) if check \
        else incoming.select(nk, *attributes)
    rows = rows.where(F.col(nk).isNotNull())
    columns = [sk, nk] + attributes
    if existing is None:
        keys = number_new_keys(rows.select(nk), nk, sk)
        return rows.join(keys, nk).select(*columns)
    # Both parts below join the same columns of the rows, which are then shuffled once.
    fresh = rows.select(F.col(nk).alias("_in_key"), *[F.col(a).alias(f"_in_{a}") for a in attributes])
    # Choose by presence, never by coalesce: an incoming null overwrites a stored value.
    old = existing.select(*columns).join(fresh, F.col(nk) == F.col("_in_key"), "left").select(
        sk, nk, *[F.when(F.col("_in_key").isNotNull(), F.col(f"_in_{a}")).otherwise(F.col(a)).alias(a) for a in attributes])
    # Only the keys of the rows are compared with the stored ones to find the new ones.
    new = rows.select(nk).join(existing.select(nk), nk, "left_anti")
    keys = number_new_keys(new, nk, sk, existing)
    added = fresh.join(keys, F.col("_in_key") == F.col(nk)).select(sk, nk, *[F.col(f"_in_{a}").alias(a) for a in attributes])
    return old.unionByName(added)
