"""Usual prices of garment types over any set of months, from one stored summary per month and type.

A summary is a quantile sketch of the prices.  Sketches of several months merge into one of the
same precision, so a new month costs one pass over its own sales only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.plans.star import Star, month_date, month_sk
from retailstar.schemas import PRICE_TYPE

# Size of a sketch.  The share of cheaper sales is then right to about 0.004.
PRECISION = 800
MONTHS = 12
BANDS = {"price_low": 0.25, "price_median": 0.5, "price_high": 0.75}


def price_summary(star: Star, precision: int = PRECISION) -> DataFrame:
    """``sales_month``, ``product_type``, ``sales_count`` and the sketch of their ``prices``."""
    types = star.dim_article.select("article_sk", F.upper(F.btrim("product_type_name", F.lit(" \t"))).alias("product_type"))
    return (star.fact.join(types.where("product_type is not null"), "article_sk").withColumn("month_sk", month_sk())
            .groupBy(month_date().alias("sales_month"), "product_type")
            .agg(F.count("*").alias("sales_count"), F.kll_sketch_agg_double(F.col("price").cast("double"), precision).alias("prices")))


def price_bands(summary: DataFrame, *period: str) -> DataFrame:
    """Number of sales and the quartiles of their prices by ``period`` and type, over all rows of
    ``summary`` that share them."""
    merged = summary.groupBy(*period, "product_type").agg(F.sum("sales_count").alias("sales_count"), F.kll_merge_agg_double("prices").alias("prices"))
    return merged.select(*period, "product_type", "sales_count",
                         *[F.kll_sketch_get_quantile_double("prices", F.lit(q)).cast(PRICE_TYPE).alias(name) for name, q in BANDS.items()])


def rolling_price_bands(summary: DataFrame, months: int = MONTHS) -> DataFrame:
    """Price bands of the last ``months`` months, for every month in which the type was sold."""
    sold = summary.select("sales_month", "product_type")
    moved = summary.select("product_type", "sales_count", "prices",
                           F.explode(F.sequence("sales_month", F.add_months("sales_month", months - 1), F.expr("interval 1 month"))).alias("sales_month"))
    return price_bands(moved.join(sold, ["sales_month", "product_type"], "left_semi"), "sales_month")
