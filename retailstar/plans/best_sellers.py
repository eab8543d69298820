"""Best-selling articles of any period, from small daily summaries.

A day's summary keeps the exact revenue of each article that took at least ``SHARE`` of the
day's revenue, and the sum of all others in one row without an article.  So it has at most
``1 / SHARE`` + 1 rows, however many articles there are.  What an article loses on the days on
which it is not kept adds up to less than ``SHARE`` of the period's revenue.  Sums do not depend on
the order in which sales arrive.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.plans.star import Star, money

SHARE = Decimal("0.0002")
# Shown from this share on.  An article with SHARE more of the true revenue is always shown.
SHOWN = Decimal("0.0008")
DAYS = 28


def best_seller_summary(star: Star, share: Decimal = SHARE) -> DataFrame:
    """``day``, ``article_sk`` (null: all articles that are not kept) and their ``revenue``."""
    sold = star.fact.groupBy("date_sk", "article_sk").agg(money(F.sum("price")).alias("revenue"))
    totals = sold.groupBy("date_sk").agg(money(F.sum("revenue")).alias("total"))
    kept = (F.col("revenue") > 0) & (F.col("revenue") >= F.col("total") * F.lit(share))
    return (sold.join(totals, "date_sk")
            .groupBy(F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd").alias("day"), F.when(kept, F.col("article_sk")).alias("article_sk"))
            .agg(money(F.sum("revenue")).alias("revenue")))


def best_sellers_between(summary: DataFrame, first: dt.date, last: dt.date, shown: Decimal = SHOWN) -> DataFrame:
    """``article_sk``, ``revenue_est`` and ``window_revenue`` of the period's best sellers."""
    inside = summary.where(F.col("day").between(first, last)).withColumn("period", F.lit(first))
    return _best(inside, "period", shown).drop("period")


def _best(days: DataFrame, period: str, shown: Decimal) -> DataFrame:
    """Best sellers of each ``period``, for which ``days`` has the summaries of its days."""
    sums = days.groupBy(period, "article_sk").agg(money(F.sum("revenue")).alias("revenue"))
    totals = sums.groupBy(period).agg(money(F.sum("revenue")).alias("window_revenue"))
    found = sums.where("article_sk is not null").join(totals, period)
    return (found.where(F.col("revenue") >= F.col("window_revenue") * F.lit(shown))
            .select(period, "article_sk", F.col("revenue").cast("double").alias("revenue_est"), "window_revenue"))


def trending_articles(summary: DataFrame, dim_article: DataFrame, days: int = DAYS, shown: Decimal = SHOWN) -> DataFrame:
    """Best sellers of the last ``days`` days, for every day with sales.

    A day's revenue enters an article's running sum on that day and leaves it ``days`` later, so
    two rows are sorted for each row of the summary, not one for each day of the window."""
    sold = summary.groupBy("day").agg(money(F.sum("revenue")).alias("revenue"))
    window = Window.orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)  # one row per day
    totals = sold.select(F.col("day").alias("as_of"), money(F.sum("revenue").over(window)).alias("window_revenue"))
    moves = F.array(F.struct(F.col("day").alias("since"), F.col("revenue").alias("change")),
                    F.struct(F.date_add("day", days).alias("since"), (-F.col("revenue")).alias("change")))
    changes = (summary.where("article_sk is not null").select("article_sk", F.inline(moves))
               .groupBy("article_sk", "since").agg(F.sum("change").alias("change")))
    in_time = Window.partitionBy("article_sk").orderBy("since")
    sums = changes.select("article_sk", "since", F.lead("since").over(in_time).alias("until"), money(F.sum("change").over(in_time)).alias("revenue"))
    held = sums.where("revenue > 0").select("article_sk", "revenue", F.explode(F.sequence("since", F.date_sub("until", 1))).alias("as_of"))
    return (held.join(F.broadcast(totals), "as_of").where(F.col("revenue") >= F.col("window_revenue") * F.lit(shown))
            .withColumn("revenue_est", F.col("revenue").cast("double"))
            .join(dim_article.select("article_sk", "article_id_nk"), "article_sk")
            .select("as_of", "article_id_nk", "revenue_est", "window_revenue"))
