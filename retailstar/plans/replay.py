"""Replay of the purchase log as nightly deliveries.

A delivery is the set of lines received on one calendar day (local time).  Each nightly
load upserts the dimensions from its own lines and replaces the stored facts of every
date present among its facts.  Two ways to run it:

* ``replay_deliveries`` runs one load per delivery in order and records each applied
  delivery, so a stopped replay resumes from the first unapplied one (nightly use);
* ``replayed_facts`` computes the facts the whole replay ends with in one plan (catch-up
  over many deliveries).  A line becomes a fact exactly when its customer is in the
  customer file and its article in the catalogue (the delivery's own upserts add them),
  so the result does not depend on history: each sale date keeps the resolvable lines
  of the last delivery that carried that date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.money import to_price
from retailstar.functions.text import padded_article_key
from retailstar.operators.joins import small_side
from retailstar.operators.validation import split_valid
from retailstar.plans.load import load_batch
from retailstar.plans.star import money
from retailstar.plans.warehouse import Warehouse

PROGRESS = "_replay_progress"


def delivery_day(received_at: str = "received_at"):
    return F.to_date(F.col(received_at))


def resolvable_lines(lines: DataFrame, shoppers: DataFrame, articles: DataFrame) -> DataFrame:
    """Valid lines of known customers and articles, with the day of their ``_delivery``."""
    valid, _ = split_valid(lines)
    customers = shoppers.select("customer_id").distinct()
    catalogue = articles.select("article_id").distinct()
    return (valid.withColumn("_delivery", delivery_day())
            .join(customers, "customer_id", "left_semi")
            .join(catalogue, "article_id", "left_semi"))


def replay_losses(lines: DataFrame, shoppers: DataFrame, articles: DataFrame) -> DataFrame:
    """What each sale date lost because its last delivery replaced the lines of earlier ones."""
    deliveries = (resolvable_lines(lines, shoppers, articles).groupBy("t_dat", "_delivery")
                  .agg(F.count("*").alias("lines"), F.sum(to_price("price")).alias("revenue")))
    dates = deliveries.groupBy(F.col("t_dat").alias("full_date")).agg(
        F.sum("lines").alias("received_lines"), F.sum("revenue").alias("revenue"),
        F.max(F.struct("_delivery", "lines", "revenue")).alias("last"))
    return dates.select("full_date", "received_lines", F.col("last.lines").alias("stored_lines"),
                        (F.col("received_lines") - F.col("last.lines")).alias("lost_lines"),
                        money(F.col("revenue") - F.col("last.revenue")).alias("lost_revenue"),
                        F.col("last._delivery").alias("last_delivery")).orderBy("full_date")


def replayed_facts(lines: DataFrame, shoppers: DataFrame, articles: DataFrame) -> DataFrame:
    """Final facts (natural keys) of replaying ``lines`` delivery by delivery."""
    resolvable = resolvable_lines(lines, shoppers, articles)
    # One row per sale date: broadcast after a size check, so the lines are not shuffled
    # by day (one day may hold a third of them).
    last = small_side(resolvable.groupBy("t_dat").agg(F.max("_delivery").alias("_delivery")))
    kept = resolvable.join(last, ["t_dat", "_delivery"])
    return kept.select(F.col("t_dat").alias("full_date"), F.col("customer_id").alias("customer_id_nk"),
                       padded_article_key("article_id").alias("article_id_nk"), "sales_channel_id",
                       to_price("price").alias("price"))


def replay_deliveries(wh: Warehouse, lines: DataFrame, shoppers: DataFrame, articles: DataFrame,
                      max_deliveries: int | None = None) -> list[str]:
    """Load each delivery in order; returns the deliveries applied by this call.

    Progress is a marker per applied delivery under the warehouse, so a rerun skips
    what is done.  ``max_deliveries`` bounds one call (e.g. one night's catch-up).
    """
    days = [r["d"] for r in lines.select(delivery_day().alias("d")).where(F.col("d").isNotNull())
            .distinct().orderBy("d").collect()]
    done = set(wh.children(wh.path(PROGRESS)))
    applied = []
    for day in days:
        tag = day.strftime("%Y%m%d")
        if tag in done:
            continue
        if max_deliveries is not None and len(applied) >= max_deliveries:
            break
        load_batch(wh, lines.where(delivery_day() == F.lit(day)), shoppers, articles, load_id=f"d{tag}")
        wh.touch(wh.path(PROGRESS, tag))
        applied.append(tag)
    return applied
