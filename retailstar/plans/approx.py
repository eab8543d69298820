"""Approximate variants of reports, for very large logs.

* distinct buyers per month and cohort from HyperLogLog++ sketches (merged map-side,
  no shuffle of distinct customer ids);
* the median age fill from a quantile summary (``percentile_approx``) instead of an
  exact median;
* the product-type ranking from floating-point partial sums instead of exact decimal
  arithmetic: the (cohort, product type) domain is small, so the map-side partial
  aggregate already is a bounded summary; doubles skip decimal arithmetic and keep the
  relative error near 1e-12, far inside the 1% the dashboard tolerates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.operators.dimensions import (
    CUSTOMER_DIM_COLUMNS,
    batch_buyers,
    check_unique,
    with_filled_age,
)
from retailstar.functions.text import upper_trimmed
from retailstar.plans.star import Star, money, month_date, month_sk

# Relative standard deviation of the distinct-count sketch: about 1%, so a group's
# estimate stays well within 5% of the exact count.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most 1/10,000 of the count.
QUANTILE_ACCURACY = 10000


def approx_monthly_active_customers(star: Star, rsd: float = DISTINCT_RSD) -> DataFrame:
    monthly = star.fact.groupBy("customer_sk", month_sk().alias("month_sk")).agg(F.sum("price").alias("price"))
    return (monthly.join(star.cohorts(), "customer_sk").groupBy("month_sk", "generation_cohort")
            .agg(F.approx_count_distinct("customer_sk", rsd).cast("long").alias("active_customers_est"),
                 money(F.sum("price")).alias("revenue"))
            .select(month_date().alias("sales_month"), "generation_cohort", "active_customers_est", "revenue")
            .orderBy("generation_cohort", "sales_month"))


def approx_median_age_dim_customer(batch: DataFrame, shoppers: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Customer dimension rows with the age fill from a quantile summary; ``fill_value``
    reports the value used."""
    kept = batch_buyers(batch, shoppers)
    check_unique(kept, "customer_id", "customer file")
    a = F.col("age")
    row = kept.select(F.percentile_approx(F.when(~F.isnan(a), a), 0.5, accuracy).alias("m")).first()
    fill = None if row is None or row["m"] is None else float(row["m"])
    return (with_filled_age(kept, fill).withColumnRenamed("customer_id", "customer_id_nk")
            .select(*CUSTOMER_DIM_COLUMNS, F.lit(fill).cast("double").alias("fill_value")))


def approx_product_type_ranking(star: Star, k: int = 3) -> DataFrame:
    """Per cohort, the ``k`` product types with the highest estimated revenue."""
    types = star.dim_article.select("article_sk", upper_trimmed("product_type_name").alias("product_type"))
    per_customer = (star.fact.join(types, "article_sk").groupBy("customer_sk", "product_type")
                    .agg(F.sum(F.col("price").cast("double")).alias("rev")))
    est = (per_customer.join(star.cohorts(), "customer_sk").groupBy("generation_cohort", "product_type")
           .agg(F.sum("rev").alias("revenue_est")))
    w = Window.partitionBy("generation_cohort").orderBy(F.desc("revenue_est"), F.asc_nulls_last("product_type"))
    return (est.withColumn("rank_est", F.row_number().over(w).cast("int")).where(F.col("rank_est") <= k)
            .orderBy("generation_cohort", "rank_est"))
