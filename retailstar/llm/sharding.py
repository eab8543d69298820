"""Balanced shards by longest-processing-time scheduling.

Rows with equal content form a group that stays in one shard.  Groups are taken by size,
largest first, and each goes to the shard with the least bytes so far, kept in a heap.

The schedule has two levels so that neither a task nor the driver sees all groups: each
bucket of groups is first packed into bundles by the same rule, then the bundles (at most
about ``bundles`` in all, or ``shards`` per bucket if that is more) are scheduled on the
driver.  Buckets with few groups leave every group as a bundle of its own, which makes the
schedule the exact one.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.tables import stored, text_or_empty

ROWS_PER_TASK = 200_000


def least_loaded(sizes: Iterable[int], bins: int) -> list[int]:
    """The bin of each size; sizes must come in falling order.  Ties take the lower bin."""
    heap = [(0, b) for b in range(bins)]
    out = []
    for size in sizes:
        load, b = heap[0]
        heapq.heapreplace(heap, (load + size, b))
        out.append(b)
    return out


def balanced_shards(docs: DataFrame, shards: int = 16, bundles: int = 65_536) -> DataFrame:
    """Shard and slot of each document: ``doc_id``, ``size`` (UTF-8 bytes plus 1),
    ``text_crc32``, ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in its
    shard).  A null text counts as empty.  An empty table gives an empty result."""
    text = text_or_empty()
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("digest"))
    groups = stored(rows.groupBy("digest").agg(F.sum("size").alias("bytes")), "shard-groups")
    buckets = max(64, math.ceil(groups.count() / ROWS_PER_TASK))
    per_bucket = max(shards, math.ceil(bundles / buckets))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["bytes", "digest"], ascending=[False, True])
        return part.assign(bundle=least_loaded(part["bytes"].tolist(), per_bucket))

    packed = stored(groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
                    .groupBy("bucket").applyInPandas(pack, "digest binary, bytes long, bucket long, bundle long"),
                    "shard-bundles")
    loads = packed.groupBy("bucket", "bundle").agg(F.sum("bytes").alias("bytes")).toPandas()
    loads = loads.sort_values(["bytes", "bucket", "bundle"], ascending=[False, True, True])
    plan = docs.sparkSession.createDataFrame(pa.table({
        "bucket": pa.array(loads["bucket"], pa.int64()), "bundle": pa.array(loads["bundle"], pa.int64()),
        "shard": pa.array(least_loaded(loads["bytes"].tolist(), shards), pa.int32())}))
    placed = packed.join(F.broadcast(plan), ["bucket", "bundle"]).select("digest", "shard")
    return with_slots(stored(rows.join(placed, "digest").drop("digest"), "shard-rows"), shards)


def with_slots(placed: DataFrame, shards: int) -> DataFrame:
    """Number the rows of each shard from 0.  A shard is numbered in parts, each starting
    where the part before it ends, so no task holds a whole shard."""
    parts = max(8, math.ceil(placed.count() / shards / ROWS_PER_TASK))
    rows = placed.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
              .select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id"))
    return (rows.withColumn("within", within).join(F.broadcast(starts), ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot")))
