"""Exact numbers of active customers in any period, from small daily summaries.

For each day the summary counts the buyers by the day on which they last bought before.  A
customer who buys in a period counts on the first day there, the one whose last purchase before
lies outside, so the counts of such rows add up to the distinct customers of the period.  The
summary has at most one row for each pair of days, generation and kind, however many customers
there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.plans.star import Star

ONLINE = 2
WINDOWS = (7, 28, 365)


def activity_summary(star: Star) -> DataFrame:
    """``day``, ``generation_cohort``, ``last_day`` (the buyers' last active day before, null for new
    ones) and their number, on any channel (``kind`` all) and counting online purchases only."""
    online = F.col("sales_channel_id") == ONLINE
    days = (star.fact.join(star.dim_channel.select("channel_sk", "sales_channel_id"), "channel_sk")
            .groupBy("customer_sk", "date_sk").agg(F.max(online).alias("online")))
    kinds = F.when(F.col("online"), F.array(F.lit("all"), F.lit("online"))).otherwise(F.array(F.lit("all")))
    days = days.select("customer_sk", F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd").alias("day"), F.explode(kinds).alias("kind"))
    own = Window.partitionBy("customer_sk", "kind").orderBy("day")
    return (days.withColumn("last_day", F.lag("day").over(own)).join(star.cohorts(), "customer_sk")
            .groupBy("day", "generation_cohort", "kind", "last_day").agg(F.count("*").alias("customers")))


def _by_kind(customers: str) -> list:
    return [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(customers))), F.lit(0)).cast("long").alias(name)
            for kind, name in (("all", "active_customers"), ("online", "online_customers"))]


def active_customers_between(summary: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct customers of each generation with a purchase from ``first`` to ``last``."""
    inside = F.col("day").between(F.lit(first), F.lit(last)) & (F.isnull("last_day") | (F.col("last_day") < F.lit(first)))
    return summary.where(inside).groupBy("generation_cohort").agg(*_by_kind("customers"))


def rolling_active_customers(summary: DataFrame, windows: tuple[int, ...] = WINDOWS) -> DataFrame:
    """Active customers of the last ``windows`` days, for every day from the first to the last one.

    A row of the summary counts in the windows that hold its day but not the last day before, so
    it enters the running number on one day and leaves it on another."""
    days = summary.select("*", F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_days"))
    enters = F.greatest("day", F.date_add("last_day", F.col("window_days")))  # greatest skips nulls
    moves = F.array(F.struct(enters.alias("as_of"), F.col("customers").alias("change")),
                    F.struct(F.date_add("day", F.col("window_days")).alias("as_of"), (-F.col("customers")).alias("change")))
    moves = days.select("generation_cohort", "window_days", "kind", F.inline(moves))
    span = summary.agg(F.min("day").alias("from"), F.max("day").alias("to"))
    groups = days.select("generation_cohort", "window_days").distinct().join(F.broadcast(span))  # one row
    calendar = groups.select("generation_cohort", "window_days", F.explode(F.sequence("from", "to")).alias("as_of"), F.lit(True).alias("shown"))
    so_far = Window.partitionBy("generation_cohort", "window_days").orderBy("as_of")
    changes = (moves.unionByName(calendar, allowMissingColumns=True).groupBy("generation_cohort", "window_days", "as_of")
               .agg(*_by_kind("change"), F.max("shown").alias("shown")))
    return (changes.select("as_of", "generation_cohort", "window_days", *[F.sum(c).over(so_far).alias(c) for c in ("active_customers", "online_customers")], "shown")
            .where("shown").drop("shown").orderBy("as_of", "generation_cohort", "window_days"))
