"""Purchase line validation: each failing line gets the first rule it breaks as its reason.

Row rules need nothing but the line; lookup rules need the customer file and the
catalogue and are resolved with joins on the distinct keys (left joins, so no line is
lost and repeated lines keep their own rows).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions.money import to_price
from retailstar.schemas import PRICE_LIMIT

def price_out_of_range(price: Column) -> Column:
    """Negative, at least the stored limit, or rounding up to it at six places."""
    return (price < 0) | (price >= PRICE_LIMIT) | (F.abs(to_price(price, wide=True)) >= PRICE_LIMIT)


def row_reason(check_date: bool = True) -> Column:
    """First failing row rule of a purchase line, or null when it passes them all."""
    rules = []
    if check_date:
        rules.append((F.col("t_dat").isNull(), "missing_date"))
    rules += [
        (F.col("customer_id").isNull(), "missing_customer"),
        (F.col("price").isNull(), "missing_price"),
        (price_out_of_range(F.col("price")), "price_out_of_range"),
        (F.col("sales_channel_id").isNull(), "missing_channel"),
    ]
    expr = None
    for cond, label in rules:
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def split_valid(batch: DataFrame, check_date: bool = True) -> tuple[DataFrame, DataFrame]:
    """(valid lines, quarantined lines with ``reason``) by the row rules only."""
    tagged = batch.withColumn("reason", row_reason(check_date))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def validate_lines(purchases: DataFrame, shoppers: DataFrame, articles: DataFrame) -> DataFrame:
    """Every purchase line with ``reason`` = first failing rule (null when it passes).

    Lookup rules: the customer id must be in the customer file (exact, case-sensitive)
    and the article id in the catalogue.
    """
    # The known ids are hashed: sorting the lines would put all those of the largest customer
    # into one task's memory.
    known_customers = shoppers.select(F.col("customer_id").alias("_cid")).distinct() \
        .withColumn("_known_customer", F.lit(True)).hint("shuffle_hash")
    known_articles = articles.select(F.col("article_id").alias("_aid")).distinct() \
        .withColumn("_known_article", F.lit(True))
    joined = (purchases
              .join(known_customers, F.col("customer_id") == F.col("_cid"), "left")
              .join(known_articles, F.col("article_id") == F.col("_aid"), "left"))
    reason = (row_reason()
              .when(F.col("_known_customer").isNull(), F.lit("unknown_customer"))
              .when(F.col("_known_article").isNull(), F.lit("unknown_article")))
    return joined.withColumn("reason", reason).drop("_cid", "_known_customer", "_aid", "_known_article")
