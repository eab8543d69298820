"""Dimension rows of one load batch, before surrogate keys are assigned.

* channel: the distinct sales channel ids of the batch;
* date: one row per observed sale date (no dense calendar), with an integer key,
  calendar parts and season;
* customer: the customer-file rows of the batch's buyers, age filled with the buyers'
  exact median, generation cohort from the filled (unrounded) age, stored age rounded
  half to even;
* article: the catalogue rows of the articles sold, with a zero-padded natural key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.calendar import date_key, season
from retailstar.functions.customer import generation_cohort, stored_age
from retailstar.functions.text import padded_article_key
from retailstar.operators.joins import ID_HASHES, id_hashes
from retailstar.schemas import ARTICLE_ATTRIBUTES


class DuplicateKeyError(ValueError):
    """A natural key occurs twice where the load requires one row."""


def build_dim_channel(batch: DataFrame) -> DataFrame:
    return batch.select("sales_channel_id").distinct()


def build_dim_date(batch: DataFrame) -> DataFrame:
    d = F.col("full_date")
    return (batch.select(F.col("t_dat").alias("full_date")).where(d.isNotNull()).distinct()
            .select(date_key(d).alias("date_sk"), d,
                    F.year(d).alias("year"), F.month(d).alias("month"),
                    F.dayofmonth(d).alias("day"), F.quarter(d).alias("quarter"),
                    season(F.month(d)).alias("season")))


def batch_buyers(batch: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Customer-file rows whose id equals a buyer of the batch (exact, case-sensitive)."""
    buyers = batch.where(F.col("customer_id").isNotNull()).select(*id_hashes("customer_id")).distinct()
    return shoppers.select("*", *id_hashes("customer_id")).join(buyers, ID_HASHES, "left_semi").drop(*ID_HASHES)


def check_unique(df: DataFrame, key: str, what: str) -> None:
    """Raise ``DuplicateKeyError`` when ``key`` repeats in ``df``."""
    repeated = df.groupBy(key).count().where(F.col("count") > 1).limit(3).collect()
    if repeated:
        raise DuplicateKeyError(f"{what}: {key} repeated, e.g. {[r[key] for r in repeated]}")


def with_filled_age(customers: DataFrame, fill: float | None) -> DataFrame:
    """Fill missing ages, derive the cohort from the unrounded age, store it rounded."""
    a = F.col("age")
    filled = F.when(a.isNull() | F.isnan(a), F.lit(fill).cast("double")).otherwise(a)
    return (customers.withColumn("_filled", filled)
            .withColumn("generation_cohort", generation_cohort(F.col("_filled")))
            .withColumn("age", stored_age(F.col("_filled")))
            .drop("_filled"))


CUSTOMER_DIM_COLUMNS = ["customer_id_nk", "age", "generation_cohort", "club_member_status",
                        "fashion_news_frequency", "postal_code"]


def buyer_stats(kept: DataFrame) -> tuple[float | None, bool]:
    """Exact median age of the kept customer rows (NaN counts as missing; the mean of the
    two middle values for an even count) and whether an id repeats, in one job.  Spark's
    exact percentile merges value-to-count maps, so the final merge holds one entry per
    distinct age (whole years), not one per customer."""
    a = F.col("age")
    row = kept.agg(F.median(F.when(~F.isnan(a), a)).alias("m"),
                   F.count(F.lit(1)).alias("n"), F.count_distinct(*id_hashes("customer_id")).alias("ids")).first()
    return (None if row["m"] is None else float(row["m"])), row["n"] > row["ids"]


def build_dim_customer(batch: DataFrame, shoppers: DataFrame, fill: float | None = None,
                       check: bool = True) -> DataFrame:
    """Customer dimension rows of the batch's buyers.  With ``check`` a buyer repeated in
    the customer file raises; without it the repeat stays in the rows (a load's key audit
    rejects it).  ``fill`` overrides the exact median (used by the approximate build)."""
    return customer_dim_rows(batch_buyers(batch, shoppers), fill, check)


def customer_dim_rows(kept: DataFrame, fill: float | None = None, check: bool = True) -> DataFrame:
    """Customer dimension rows of the buyers' rows in the customer file."""
    if fill is None:
        m, repeated = buyer_stats(kept)
        if check and repeated:
            check_unique(kept, "customer_id", "customer file")
    else:
        m = fill
        if check:
            check_unique(kept, "customer_id", "customer file")
    return (with_filled_age(kept, m)
            .withColumnRenamed("customer_id", "customer_id_nk")
            .select(*CUSTOMER_DIM_COLUMNS))


ARTICLE_DIM_COLUMNS = ["article_id_nk"] + ARTICLE_ATTRIBUTES


def build_dim_article(batch: DataFrame, articles: DataFrame) -> DataFrame:
    sold = batch.select("article_id").distinct()
    return (articles.join(sold, "article_id", "left_semi")
            .withColumn("article_id_nk", padded_article_key("article_id"))
            .select(*ARTICLE_DIM_COLUMNS))
