"""Fact rows of a load batch: each purchase line resolved to the stored dimension keys.

* ``date_sk`` is computed from the sale date; customer, article and channel keys come
  from the whole stored dimensions (inner joins, so unresolvable lines drop).
* Identical purchase lines stay separate facts.
* ``sale_id`` is unique and repeatable: ``epoch_day * 2^42 + bucket * 2^32 + n`` where
  ``bucket`` is a hash of the line's own values and ``n`` numbers the lines of one
  (day, bucket) in the order of those values.  Identical lines are interchangeable, so the
  stored rows do not depend on how or in what format the lines were delivered.  Hashing
  spreads even a day holding a third of all lines over 1,024 window partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.calendar import date_key
from retailstar.functions.money import to_price
from retailstar.functions.text import padded_article_key
from retailstar.operators.joins import ID_HASHES, id_hashes
from retailstar.schemas import PRICE_TYPE

SALE_BUCKETS = 1024
_DAY_SHIFT = 1 << 42
_BUCKET_SHIFT = 1 << 32

LINE_VALUES = ["customer_id", "article_id", "sales_channel_id", "price_raw"]
# The same order without the long customer id: ``customer_place`` rises with it.
LINE_ORDER = ["customer_place", "article_id", "sales_channel_id", "price_raw"]
FACT_COLUMNS = ["sale_id", "date_sk", "customer_sk", "article_sk", "channel_sk", "price"]


def keyed_lines(batch: DataFrame) -> DataFrame:
    """Batch lines with the keys they are looked up by."""
    return (batch.withColumn("date_sk", date_key("t_dat"))
            .withColumn("article_id_nk", padded_article_key("article_id")))


def _dimension_maps(dim_customer: DataFrame, dim_article: DataFrame, dim_channel: DataFrame):
    c = dim_customer.select(F.col("customer_id_nk").alias("customer_id"), "customer_sk")
    a = dim_article.select("article_id_nk", "article_sk")
    ch = dim_channel.select("sales_channel_id", "channel_sk")
    return c, a, ch


def resolve_facts(batch: DataFrame, dim_customer: DataFrame, dim_article: DataFrame,
                  dim_channel: DataFrame) -> DataFrame:
    """Lines that resolve in all three dimensions, with their surrogate keys, natural keys
    and a wide exact price (``price``, decimal(38,6)) that audits can range-check.

    ``sale_bucket`` and ``customer_place`` let ``with_sale_ids`` number the lines without the
    customer id, which is most of a line's bytes."""
    c, a, ch = _dimension_maps(dim_customer, dim_article, dim_channel)
    placed = (c.orderBy("customer_id").withColumn("customer_place", F.monotonically_increasing_id())
              .select("*", *id_hashes("customer_id")))
    # The lines travel with hashes of their customer id; the id itself comes from the dimension.
    lines = (batch.withColumnRenamed("price", "price_raw")
             .withColumn("sale_bucket", F.pmod(F.xxhash64(*LINE_VALUES), F.lit(SALE_BUCKETS)).cast("int"))
             .select("*", *id_hashes("customer_id")).drop("customer_id"))
    # Other keys are derived after the customer lookup, so that its shuffle carries plain lines only.
    return (keyed_lines(lines.join(placed, ID_HASHES).drop(*ID_HASHES))
            .withColumn("price", to_price("price_raw", wide=True))
            .join(a, "article_id_nk")
            .join(ch, "sales_channel_id"))


def lookup_losses(batch: DataFrame, dim_customer: DataFrame, dim_article: DataFrame,
                  dim_channel: DataFrame) -> DataFrame:
    """Every batch line with ``drop_reason``: the first lookup that fails, in the order
    customer, article, channel; null for lines that become facts."""
    c, a, ch = _dimension_maps(dim_customer, dim_article, dim_channel)
    joined = (keyed_lines(batch)
              .join(c, "customer_id", "left")
              .join(a, "article_id_nk", "left")
              .join(ch, "sales_channel_id", "left"))
    reason = (F.when(F.col("customer_sk").isNull(), F.lit("unknown_customer"))
              .when(F.col("article_sk").isNull(), F.lit("unknown_article"))
              .when(F.col("channel_sk").isNull(), F.lit("unknown_channel")))
    return joined.withColumn("drop_reason", reason)


def with_sale_ids(facts: DataFrame, partitions: int | None = None) -> DataFrame:
    """Add ``sale_id`` to resolved facts.  The range partitioning on (date_sk, bucket) also serves the
    write: each task then holds few days, so day partitions get few files.  The number
    of ranges is fixed (``spark.sql.shuffle.partitions`` by default) so the day files are
    written by many tasks rather than coalesced into one."""
    if partitions is None:
        partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    within = Window.partitionBy("date_sk", "sale_bucket").orderBy(*LINE_ORDER)
    epoch_day = F.datediff(F.col("t_dat"), F.lit("1970-01-01").cast("date")).cast("long")
    n = F.row_number().over(within) - 1
    sale_id = (epoch_day * F.lit(_DAY_SHIFT) + F.col("sale_bucket") * F.lit(_BUCKET_SHIFT) + F.col("_n"))
    return (facts.repartitionByRange(partitions, "date_sk", "sale_bucket")
            .withColumn("_n", n)
            .withColumn("sale_id", F.when(F.col("_n") < F.lit(_BUCKET_SHIFT), sale_id)
                        .otherwise(F.raise_error(F.lit("more than 2^32 lines in one day bucket"))).cast("long"))
            .drop("_n"))


def stored_fact_columns(facts: DataFrame | None = None) -> list[Column]:
    """Projection to the stored fact schema; the price becomes decimal(10,6)."""
    return [F.col("sale_id"), F.col("date_sk"), F.col("customer_sk"), F.col("article_sk"),
            F.col("channel_sk"), F.col("price").cast(PRICE_TYPE).alias("price")]


def build_facts(batch: DataFrame, dim_customer: DataFrame, dim_article: DataFrame,
                dim_channel: DataFrame) -> DataFrame:
    """Candidate facts with sale ids, surrogate keys, natural keys and the wide price."""
    return with_sale_ids(resolve_facts(batch, dim_customer, dim_article, dim_channel))
