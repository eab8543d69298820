"""Extraction: one calendar year of purchases and a reproducible sample of whole customers.

The sample keeps exactly ``floor(n * fraction)`` of the ``n`` distinct customers, chosen
by the order of ``md5(seed + ':' + customer_id)`` (ties by id), and keeps every line of a
chosen customer.  The choice depends only on the ids and the seed, never on file order or
partitioning, and a customer with many lines is no likelier to be chosen than one with few.

At scale the k-th smallest hash is found without sorting all customers: a histogram over
the first four hex digits of the hash (65,536 buckets at most) locates the bucket that
holds the k-th customer, and only that bucket (about n / 65,536 ids) is ordered.  The
sample is then a plain row filter ``hash <= threshold``; no join, so the hot customer
account never lands in a single join partition.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

HASH_PREFIX_DIGITS = 4


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year + 1, 1, 1)


def year_filter(purchases: DataFrame, year: int, date_col: str = "t_dat") -> DataFrame:
    """Lines dated in ``year``; null dates never pass.  Written as a date range so the
    predicate reaches the Parquet scan (``year(col) = N`` would not be pushed down)."""
    start, end = year_bounds(year)
    d = F.col(date_col)
    return purchases.where((d >= F.lit(start)) & (d < F.lit(end)))


def sample_hash(customer: Column, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), customer))


@dataclass(frozen=True)
class SampleCut:
    """The sampled customers are those whose (hash, id) is at most (hash, id) of the cut."""
    customers: int
    kept: int
    hash: str | None
    customer_id: str | None

    def predicate(self, customer: Column, seed: int) -> Column:
        if self.kept <= 0 or self.hash is None:
            return F.lit(False)
        h = sample_hash(customer, seed)
        return customer.isNotNull() & (
            (h < F.lit(self.hash)) | ((h == F.lit(self.hash)) & (customer <= F.lit(self.customer_id))))


def sample_cut(batch: DataFrame, fraction: float, seed: int, customer_col: str = "customer_id") -> SampleCut:
    """Locate the k-th smallest (hash, id) among the distinct non-null customers."""
    cust = F.col(customer_col)
    keys = (batch.where(cust.isNotNull()).select(cust.alias("cid")).distinct()
            .withColumn("h", sample_hash(F.col("cid"), seed))
            .withColumn("bucket", F.substring("h", 1, HASH_PREFIX_DIGITS)))
    hist = keys.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    # The histogram has at most 16^4 rows, so windows without a partition key stay bounded.
    running = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (hist.withColumn("upto", F.sum("n").over(running))
           .withColumn("total", F.sum("n").over(Window.partitionBy()))
           .withColumn("k", F.floor(F.col("total") * F.lit(float(fraction))).cast("long")))
    boundary = cum.where(F.col("upto") >= F.col("k")).orderBy("bucket").first()
    if boundary is None:
        return SampleCut(0, 0, None, None)
    n, k = int(boundary["total"]), int(boundary["k"])
    log.info("customer sample: %d of %d customers (fraction %s, seed %s)", k, n, fraction, seed)
    if k <= 0:
        return SampleCut(n, 0, None, None)
    need = k - (int(boundary["upto"]) - int(boundary["n"]))
    inside = (keys.where(F.col("bucket") == F.lit(boundary["bucket"]))
              .orderBy("h", "cid").limit(need)
              .agg(F.max(F.struct("h", "cid")).alias("cut")).first()["cut"])
    return SampleCut(n, k, inside["h"], inside["cid"])


def customer_sample(batch: DataFrame, fraction: float = 0.05, seed: int = 42,
                    customer_col: str = "customer_id") -> DataFrame:
    """All lines of ``floor(n * fraction)`` customers chosen by seed; lines without a
    customer are never sampled.  ``fraction >= 1`` keeps every line."""
    cust = F.col(customer_col)
    if fraction >= 1:
        return batch
    cut = sample_cut(batch, fraction, seed, customer_col)
    return batch.where(cut.predicate(cust, seed))


def sampled_customer_lines(batch: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """One row per sampled customer with its number of lines (repeats counted)."""
    sampled = customer_sample(batch, fraction, seed)
    return sampled.groupBy("customer_id").agg(F.count(F.lit(1)).alias("lines"))
