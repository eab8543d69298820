"""The dated history of customer attributes, and sales under the attributes of their time.

The customer dimension keeps only the latest attributes.  Here every change of a delivery starts
a new version, so a sale can be reported under the cohort that its customer had on that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.plans.customers import UPDATE_ATTRIBUTES, filled_delivery_rows
from retailstar.plans.star import Star, money


def split_conflicts(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows, conflicting rows) of deliveries.  Exact repeats within a delivery count once;
    if rows for one customer differ, none of them is usable."""
    same = Window.partitionBy("delivered_on", "customer_id")
    rows = updates.distinct().withColumn("_versions", F.count("*").over(same))
    return rows.where("_versions = 1").drop("_versions"), rows.where("_versions > 1").drop("_versions")


def customer_versions(dim_customer: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every version of each customer's attributes, valid from ``valid_from`` up to the day before
    ``valid_to``; null is without bound.  Stored customers start with their stored attributes,
    others with their first delivery.  A delivered row that changes nothing starts no version."""
    stored = dim_customer.select("customer_id_nk", F.lit(None).cast("date").alias("valid_from"), *UPDATE_ATTRIBUTES)
    delivered = filled_delivery_rows(deliveries).select(
        F.col("customer_id").alias("customer_id_nk"), F.col("delivered_on").alias("valid_from"), *UPDATE_ATTRIBUTES)
    in_time = Window.partitionBy("customer_id_nk").orderBy(F.asc_nulls_first("valid_from"))
    now = F.struct(*UPDATE_ATTRIBUTES)
    changed = (stored.unionByName(delivered).withColumn("_before", F.lag(now).over(in_time))
               .where(F.isnull("_before") | ~now.eqNullSafe(F.col("_before"))))
    return changed.select("customer_id_nk", F.row_number().over(in_time).alias("version"), "valid_from",
                          F.lead("valid_from").over(in_time).alias("valid_to"), *UPDATE_ATTRIBUTES)


def sales_by_version(versions: DataFrame, star: Star) -> DataFrame:
    """``versions`` with the lines and revenue of each, 0 without sales.

    A customer's sales are summed by day and sorted together with the versions, so each day takes
    the last version before it.  However often a customer buys, a day is one row, and it carries the
    short surrogate key.  Customers without one have no sales."""
    days = (star.fact.groupBy("customer_sk", "date_sk").agg(F.count("*").alias("lines"), F.sum("price").alias("revenue"))
            .select("customer_sk", F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd").alias("day"), "lines", "revenue"))
    keyed = versions.join(star.dim_customer.select("customer_id_nk", "customer_sk"), "customer_id_nk", "left")
    starts = keyed.where("customer_sk is not null").select("customer_sk", F.col("valid_from").alias("day"), "version")
    in_time = Window.partitionBy("customer_sk").orderBy(F.asc_nulls_first("day"), F.desc_nulls_last("version"))
    sums = (starts.unionByName(days, allowMissingColumns=True)
            .withColumn("version", F.last("version", ignorenulls=True).over(in_time))
            .groupBy("customer_sk", "version").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")))
    return keyed.join(sums, ["customer_sk", "version"], "left").select(
        *versions.columns, F.coalesce("lines", F.lit(0)).alias("lines"), money(F.coalesce("revenue", F.lit(0))).alias("revenue"))
