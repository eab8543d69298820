"""Reports on whole baskets: what a customer pays and buys at one time.

A basket is a receipt with its lines.  A receipt that is delivered again repeats its lines
with the same line numbers; such copies count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.functions.money import to_price
from retailstar.operators.dimensions import build_dim_customer
from retailstar.plans.star import money

PRICE_LIMIT = 10_000


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each receipt line once.  Dealing the lines by receipt first lets the copies be dropped,
    and the lines of a receipt be gathered, without another shuffle."""
    return lines.repartition("receipt_id").dropDuplicates(["receipt_id", "line_no"])


def with_cohort(baskets: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The generation of each basket's customer; null for guests and unknown customers."""
    customers = build_dim_customer(baskets, shoppers).select(F.col("customer_id_nk").alias("customer_id"), "generation_cohort")
    # Guests have no customer to look up; in the join they would all meet in one task.
    guests = baskets.where("customer_id is null").withColumn("generation_cohort", F.lit(None).cast("string"))
    return baskets.where("customer_id is not null").join(customers, "customer_id", "left").unionByName(guests)


def priced_baskets(receipts: DataFrame, lines: DataFrame) -> DataFrame:
    """Receipts with the number and sum of their lines that have a plausible price."""
    counted = distinct_lines(lines.where((F.col("price") >= 0) & (F.col("price") < PRICE_LIMIT)))
    totals = counted.groupBy("receipt_id").agg(F.count("*").alias("lines"), F.sum(to_price("price", wide=True)).alias("revenue"))
    return receipts.join(totals, "receipt_id")


def basket_report(baskets: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Number, value and size of ``priced_baskets`` by month, generation and channel."""
    return (with_cohort(baskets, shoppers)
            .groupBy(F.trunc("t_dat", "month").alias("sales_month"), "generation_cohort", "sales_channel_id")
            .agg(F.count("*").alias("baskets"), F.sum("lines").alias("lines"), money(F.sum("revenue")).alias("revenue"),
                 F.median("lines").alias("median_basket_lines"), F.count_if(F.col("lines") == 1).alias("single_line_baskets"))
            .select("sales_month", "generation_cohort", "sales_channel_id", "baskets", "lines", "revenue",
                    (F.col("revenue").cast("double") / F.col("baskets")).alias("avg_basket_value"),
                    "median_basket_lines", "single_line_baskets")
            .orderBy("sales_month", "generation_cohort", "sales_channel_id"))


def typed_baskets(receipts: DataFrame, lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Receipts with the sorted set of garment types on them."""
    names = articles.select("article_id", F.upper(F.btrim("product_type_name", F.lit(" \t"))).alias("product_type"))
    types = (lines.select("receipt_id", "article_id").join(names, "article_id", "left")
             .groupBy("receipt_id").agg(F.array_sort(F.collect_set("product_type")).alias("types")))
    return receipts.join(types, "receipt_id")


def types_bought_together(baskets: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Per generation, the pairs of garment types found together in ``typed_baskets``, and how
    much more often than chance (``lift``).  Baskets with the same types are counted before
    their pairs are formed, so common small baskets cost one row."""
    alike = with_cohort(baskets, shoppers).groupBy("generation_cohort", "types").agg(F.count("*").alias("n"))
    group = F.coalesce("generation_cohort", F.lit("")).alias("group")
    totals = alike.groupBy(group).agg(F.sum("n").alias("baskets"))
    single = alike.select(group, F.explode("types").alias("type"), "n").groupBy("group", "type").agg(F.sum("n").alias("n"))
    later = F.transform("types", lambda a, i: F.transform(
        F.slice("types", i + 2, F.size("types")), lambda b: F.struct(a.alias("type_a"), b.alias("type_b"))))
    pairs = (alike.select(group, "n", F.inline(F.flatten(later))).groupBy("group", "type_a", "type_b")
             .agg(F.sum("n").alias("baskets_both")))
    return (pairs.join(totals, "group")
            .join(single.select("group", F.col("type").alias("type_a"), F.col("n").alias("baskets_a")), ["group", "type_a"])
            .join(single.select("group", F.col("type").alias("type_b"), F.col("n").alias("baskets_b")), ["group", "type_b"])
            .select(F.nullif("group", F.lit("")).alias("generation_cohort"), "type_a", "type_b", "baskets_both", "baskets_a", "baskets_b",
                    (F.col("baskets_both") * F.col("baskets") / (F.col("baskets_a") * F.col("baskets_b"))).alias("lift"))
            .orderBy("generation_cohort", "type_a", "type_b"))
