"""Join helpers."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest side, in rows and in bytes of text, that is broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 64 << 20


# Columns that stand for a long text id.
ID_HASHES = ["_id_hash", "_id_hash_too"]


def id_hashes(column: str) -> list[Column]:
    """Two 64-bit hashes of a text id (null for null), to join and group by instead of the id.
    Customer ids have 64 characters, which would be most of what a shuffle of purchase lines
    writes.  That any two of a billion ids share both hashes has a chance below 1e-20."""
    known = F.col(column).isNotNull()
    return [F.when(known, F.xxhash64(F.col(column))).alias(ID_HASHES[0]),
            F.when(known, F.xxhash64(F.lit(1), F.col(column))).alias(ID_HASHES[1])]


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """``df`` marked for broadcast once a count shows that it has at most ``max_rows`` rows
    and, written as JSON, ``max_bytes`` bytes; a larger ``df`` is returned unmarked and joins by shuffle.  The side is cached by the
    count so the join does not compute it again; it is small by the check, and Spark
    evicts cached blocks under memory pressure (a lost block is recomputed)."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if cached.limit(max_rows + 1).count() <= max_rows:
        size = cached.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
        if size <= max_bytes:
            return F.broadcast(cached)
    cached.unpersist()
    return df
