"""Months whose purchase deliveries differ in kind from the month before.

Each month is reduced to the number of lines per value of a column.  Two months are as far
apart as the largest difference between their shares of lines: with at most some value for
prices and delays, with exactly that value for channels and garment types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDERED = ("price", "delay_days")
TOLERANCE = 0.05


def value_counts(purchases: DataFrame, articles: DataFrame) -> DataFrame:
    """``received_month``, ``column_name``, the value as a ``number`` or a ``label``, and its lines ``n``."""
    month = F.trunc("received_at", "month").alias("received_month")
    delay = F.datediff(F.to_date("received_at"), "t_dat")
    numbers = {"price": F.nanvl("price", F.lit(None).cast("double")), "sales_channel_id": F.col("sales_channel_id"), "delay_days": delay}
    numbers = F.array(*[F.struct(F.lit(name).alias("column_name"), value.cast("double").alias("number")) for name, value in numbers.items()])
    numbers = purchases.select(month, F.inline(numbers)).groupBy("received_month", "column_name", "number").agg(F.count("*").alias("n"))
    types = (purchases.groupBy(month, "article_id").agg(F.count("*").alias("n"))
             .join(articles.select("article_id", F.col("product_type_name").alias("label")), "article_id", "left")
             .groupBy("received_month", F.lit("product_type_name").alias("column_name"), "label").agg(F.sum("n").alias("n")))
    return numbers.unionByName(types, allowMissingColumns=True)


def drift_by_month(counts: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """How far each month is from the nearest earlier one, per column.  ``counts`` is read several times."""
    by_month = Window.orderBy("received_month")  # one row a month
    months = (counts.where("column_name = 'price'").groupBy("received_month").agg(F.sum("n").alias("lines"))
              .select("received_month", "lines", F.lag("lines").over(by_month).alias("previous_lines"), F.lead("received_month").over(by_month).alias("next_month")))
    # Each month's counts enter twice: as its own, and as the previous ones of the next month.
    own = F.struct("received_month", F.col("n").alias("own"), F.lit(0).cast("long").alias("previous"))
    later = F.struct(F.col("next_month").alias("received_month"), F.lit(0).cast("long").alias("own"), F.col("n").alias("previous"))
    pairs = (counts.join(months.select("received_month", "next_month"), "received_month").select("column_name", "number", "label", F.inline(F.array(own, later)))
             .groupBy("received_month", "column_name", "number", "label").agg(F.sum("own").alias("own"), F.sum("previous").alias("previous")))
    ordered = F.col("column_name").isin(*ORDERED)
    shares = pairs.where(~ordered).drop("number", "label").unionByName(_up_to_each_value(pairs.where(ordered)))
    distance = F.round(F.max(F.abs(F.col("own") / F.col("lines") - F.col("previous") / F.col("previous_lines"))), 6)
    noise = 2 * F.sqrt(1 / F.col("lines") + 1 / F.col("previous_lines"))
    return (shares.join(months.where("previous_lines is not null").drop("next_month"), "received_month")
            .groupBy("received_month", "column_name", "lines", "previous_lines").agg(distance.alias("distance"))
            .withColumn("drifted", F.col("distance") > tolerance + noise))


def _up_to_each_value(pairs: DataFrame) -> DataFrame:
    """Lines with at most each value.  Values are summed in ranges first, so that no task has to
    order all prices of a month.  Null is the lowest value."""
    size = F.floor(F.log2(1 + F.abs("number") * 1_000_000) * 64)
    pairs = pairs.withColumn("range", F.when(F.col("number") < 0, -size).otherwise(size))
    group = ["received_month", "column_name"]
    sums = ("own", "previous")
    below = Window.partitionBy(*group).orderBy(F.asc_nulls_first("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = (pairs.groupBy(*group, "range").agg(*[F.sum(c).alias(c) for c in sums])
              .select(*group, F.col("range").alias("of"), *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"{c}_below") for c in sums]))
    inside = Window.partitionBy(*group, "range").orderBy(F.asc_nulls_first("number"))
    return (pairs.select(*group, "range", *[F.sum(c).over(inside).alias(c) for c in sums])
            .join(ranges.withColumnsRenamed({c: f"r_{c}" for c in group}),
                  (F.col("received_month") == F.col("r_received_month")) & (F.col("column_name") == F.col("r_column_name")) & F.col("range").eqNullSafe(F.col("of")))
            .select(*group, *[(F.col(c) + F.col(f"{c}_below")).alias(c) for c in sums]))
