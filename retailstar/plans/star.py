"""The star schema as DataFrames, the shared slice used by the dashboard, and the
denormalised sales view.

Reports aggregate facts before joining dimensions wherever the grain allows: one
customer account holds a tenth of all lines, and rolling its facts up to, say, one row
per month first means the join to the customer dimension no longer sees that skew.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.plans.warehouse import Warehouse
from retailstar.schemas import MONEY_SUM_TYPE


@dataclass(frozen=True)
class Star:
    fact: DataFrame
    dim_date: DataFrame
    dim_customer: DataFrame
    dim_article: DataFrame
    dim_channel: DataFrame

    @classmethod
    def from_warehouse(cls, wh: Warehouse) -> "Star":
        return cls(wh.facts(), wh.table("dim_date"), wh.table("dim_customer"),
                   wh.table("dim_article"), wh.table("dim_channel"))

    def sliced(self, date_from: dt.date | None = None, date_to: dt.date | None = None,
               cohorts: tuple[str, ...] | list[str] = ()) -> "Star":
        """Facts inside [date_from, date_to] (inclusive, by fact date) of customers in
        ``cohorts`` (empty means all).  The date bounds prune fact partitions."""
        fact = self.fact
        if date_from is not None:
            fact = fact.where(F.col("date_sk") >= _key(date_from))
        if date_to is not None:
            fact = fact.where(F.col("date_sk") <= _key(date_to))
        if cohorts:
            fact = fact.join(self.members(cohorts), "customer_sk", "left_semi")
        return replace(self, fact=fact)

    def members(self, cohorts: tuple[str, ...] | list[str]) -> DataFrame:
        """Customers of the given cohorts."""
        return self.dim_customer.where(F.col("generation_cohort").isin(list(cohorts)))

    def cohorts(self, keep_null: bool = False) -> DataFrame:
        c = self.dim_customer.select("customer_sk", "generation_cohort")
        return c if keep_null else c.where(F.col("generation_cohort").isNotNull())


def _key(d: dt.date) -> int:
    return d.year * 10000 + d.month * 100 + d.day


def month_sk(date_sk: str = "date_sk") -> Column:
    """``yyyyMM`` of an integer ``yyyyMMdd`` key."""
    return F.floor(F.col(date_sk) / F.lit(100)).cast("int")


def month_date(month_key: str = "month_sk") -> Column:
    """First day of the month of a ``yyyyMM`` key, as a DATE."""
    m = F.col(month_key)
    return F.make_date(F.floor(m / F.lit(100)).cast("int"), F.pmod(m, F.lit(100)).cast("int"), F.lit(1))


def money(c) -> Column:
    """Re-type a sum of sums back to the report's decimal(20,6)."""
    return (F.col(c) if isinstance(c, str) else c).cast(MONEY_SUM_TYPE)


def cohort_totals(star: Star, labels: DataFrame, *groups: str) -> DataFrame:
    """``rev`` and ``n`` (lines) per non-null cohort and ``groups``, which may name columns of
    the facts and of ``labels`` (one row per ``article_sk``).  Articles are looked up first:
    a customer buys far fewer labels than articles, so fewer rows meet the customers."""
    per_customer = (star.fact.join(labels, "article_sk").groupBy("customer_sk", *groups)
                    .agg(F.sum("price").alias("rev"), F.count(F.lit(1)).alias("n")))
    return (per_customer.join(star.cohorts(), "customer_sk").groupBy("generation_cohort", *groups)
            .agg(F.sum("rev").alias("rev"), F.sum("n").alias("n")))


def facts_with_natural_keys(star: Star, with_sale_id: bool = True) -> DataFrame:
    """Stored facts with natural keys instead of surrogate keys."""
    f = star.fact
    joined = (f.join(star.dim_date.select("date_sk", "full_date"), "date_sk")
              .join(star.dim_customer.select("customer_sk", "customer_id_nk"), "customer_sk")
              .join(star.dim_article.select("article_sk", "article_id_nk"), "article_sk")
              .join(star.dim_channel.select("channel_sk", "sales_channel_id"), "channel_sk"))
    cols = ["full_date", "customer_id_nk", "article_id_nk", "sales_channel_id", "price"]
    return joined.select(*((["sale_id"] if with_sale_id else []) + cols))


def sales_star_view(star: Star) -> DataFrame:
    """Every fact with its date, customer, article and channel attributes (inner joins on
    surrogate keys; facts lacking any dimension row drop)."""
    d = star.dim_date.select("date_sk", "full_date", "year", "month", "season")
    c = star.dim_customer.select("customer_sk", "customer_id_nk", "age", "generation_cohort")
    a = star.dim_article.select("article_sk", "article_id_nk", "product_type_name", "product_group_name",
                                "colour_group_name", "department_name")
    ch = star.dim_channel.select("channel_sk", "sales_channel_id")
    return (star.fact.join(d, "date_sk").join(c, "customer_sk").join(a, "article_sk").join(ch, "channel_sk")
            .select("full_date", "year", "month", "season", "customer_id_nk", "age", "generation_cohort",
                    "article_id_nk", "product_type_name", "product_group_name", "colour_group_name",
                    "department_name", "sales_channel_id", "price"))

