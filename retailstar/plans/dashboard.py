"""Dashboard datasets: headline figures, colour-tone treemap, and the slicer grain.

Facts outside the dashboard's date and cohort slicers never reach a total, so running totals
and growth restart at the slice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.text import main_tone
from retailstar.plans import reports
from retailstar.plans.star import Star, cohort_totals, money, month_date, month_sk
from retailstar.schemas import MONEY_AVG_TYPE, MONEY_SUM_TYPE

# The dashboard's default slice: March 2019 to February 2020, the two youngest cohorts.
DEFAULT_SLICE = {
    "date_from": dt.date(2019, 3, 1),
    "date_to": dt.date(2020, 2, 29),
    "cohorts": ("Gen Z", "Millennial"),
}


def _kpis(per_customer: DataFrame) -> DataFrame:
    lines = F.sum("n").cast("decimal(20,0)")
    return per_customer.agg(
        F.sum("rev").cast(MONEY_SUM_TYPE).alias("total_revenue"),
        F.count("customer_sk").cast("long").alias("active_customers"),
        (F.sum("rev").cast(MONEY_SUM_TYPE) / lines).cast(MONEY_AVG_TYPE).alias("avg_ticket"))


def _per_customer(star: Star) -> DataFrame:
    return star.fact.groupBy("customer_sk").agg(F.sum("price").alias("rev"), F.count("price").alias("n"))


def kpi_summary(star: Star) -> DataFrame:
    """One row: total revenue, distinct active customers and the mean price per line."""
    return _kpis(_per_customer(star))


def _tones(star: Star) -> DataFrame:
    return (star.dim_article.where(F.col("colour_group_name").isNotNull())
            .select("article_sk", main_tone("colour_group_name").alias("main_tone")))


def tone_breakdown(star: Star) -> DataFrame:
    """Revenue and sales count per main colour tone (articles with a colour; a null tone
    is its own row)."""
    per_article = star.fact.groupBy("article_sk").agg(F.sum("price").alias("rev"), F.count(F.lit(1)).alias("n"))
    return (per_article.join(_tones(star), "article_sk").groupBy("main_tone")
            .agg(money(F.sum("rev")).alias("revenue"), F.sum("n").cast("long").alias("sales_count"))
            .orderBy(F.desc("revenue"), F.asc_nulls_last("main_tone")))


def tone_breakdown_by_cohort(star: Star) -> DataFrame:
    """Revenue, sales and revenue share per (cohort, main tone), non-null cohorts."""
    grouped = cohort_totals(star, _tones(star), "main_tone").select(
        "generation_cohort", "main_tone", money("rev").alias("revenue"), F.col("n").cast("long").alias("sales_count"))
    cohort_total = F.sum("revenue").over(Window.partitionBy("generation_cohort"))
    return (grouped.withColumn("revenue_share", F.col("revenue").cast("double") / money(cohort_total).cast("double"))
            .orderBy("generation_cohort", F.desc("revenue"), F.asc_nulls_last("main_tone")))


def kpis_by_month_and_cohort(star: Star) -> DataFrame:
    """Headline figures per (month, cohort); a null cohort is its own group.  Active
    customers do not add up across rows."""
    per = star.fact.groupBy("customer_sk", month_sk().alias("month_sk")).agg(
        F.sum("price").alias("rev"), F.count(F.lit(1)).alias("n"))
    grouped = (per.join(star.cohorts(keep_null=True), "customer_sk")
               .groupBy("month_sk", "generation_cohort")
               .agg(money(F.sum("rev")).alias("revenue"), F.count(F.lit(1)).cast("long").alias("active_customers"),
                    F.sum("n").cast("long").alias("sales_count")))
    avg = (F.col("revenue") / F.col("sales_count").cast("decimal(20,0)")).cast(MONEY_AVG_TYPE)
    return (grouped.select(month_date().alias("sales_month"), "generation_cohort", "revenue",
                           "active_customers", "sales_count", avg.alias("avg_ticket"))
            .orderBy("sales_month", F.asc_nulls_last("generation_cohort")))


def _slice(star: Star, date_from, date_to, cohorts) -> Star:
    """The slice for reports that join the customer dimension to facts rolled up by customer:
    the cohorts are cut in the dimension, so no single line is joined for them."""
    sliced = star.sliced(date_from, date_to)
    return replace(sliced, dim_customer=star.members(cohorts)) if cohorts else sliced


def sliced_monthly_growth(star: Star, date_from=DEFAULT_SLICE["date_from"], date_to=DEFAULT_SLICE["date_to"],
                          cohorts=DEFAULT_SLICE["cohorts"]) -> DataFrame:
    return reports.monthly_growth(_slice(star, date_from, date_to, cohorts))


def sliced_ytd_revenue(star: Star, date_from=DEFAULT_SLICE["date_from"], date_to=DEFAULT_SLICE["date_to"],
                       cohorts=DEFAULT_SLICE["cohorts"]) -> DataFrame:
    return reports.ytd_revenue_by_channel(_slice(star, date_from, date_to, cohorts))


def sliced_kpis(star: Star, date_from=DEFAULT_SLICE["date_from"], date_to=DEFAULT_SLICE["date_to"],
                cohorts=DEFAULT_SLICE["cohorts"]) -> DataFrame:
    per_customer = _per_customer(star.sliced(date_from, date_to))
    if cohorts:
        # An inner join on the unique key: Spark would move a semi join below the roll-up.
        per_customer = per_customer.join(star.members(cohorts).select("customer_sk"), "customer_sk")
    return _kpis(per_customer)


def sliced_top_products(star: Star, date_from=DEFAULT_SLICE["date_from"], date_to=DEFAULT_SLICE["date_to"],
                        cohorts=DEFAULT_SLICE["cohorts"], k: int = 3) -> DataFrame:
    return reports.top_products_by_cohort(_slice(star, date_from, date_to, cohorts), k)
