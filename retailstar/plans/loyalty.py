"""Reports on how customers behave over time: value scores and retention.

Facts are rolled up by customer and day, or month, before anything else, so the account
that holds a tenth of all lines is a few hundred rows by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.plans.star import Star, money, month_date, month_sk

SCORES = 5
MEASURES = ["last_day", "purchase_days", "revenue"]


def score_bounds(customers: DataFrame) -> dict[str, list]:
    """For each measure the values that a customer must exceed to score 2, 3, 4 and 5.

    Distinct values are counted, then summed up in levels about one per cent wide, so that
    no task sorts all values; only the bounds come to the driver."""
    values = (customers.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(20,6)").alias("value")) for m in MEASURES])))
        .groupBy("measure", "value").agg(F.count("*").alias("n"))
        .withColumn("level", F.floor(64 * F.log2(F.greatest(F.col("value").cast("double"), F.lit(0.0)) + 1e-6))))
    earlier = Window.partitionBy("measure").orderBy("level").rowsBetween(Window.unboundedPreceding, -1)
    levels = (values.groupBy("measure", "level").agg(F.sum("n").alias("held"))
              .withColumn("start", F.coalesce(F.sum("held").over(earlier), F.lit(0)))
              .withColumn("customers", F.sum("held").over(Window.partitionBy("measure"))))
    up_to = F.col("start") + F.sum("n").over(Window.partitionBy("measure", "level").orderBy("value"))
    rows = (values.join(levels, ["measure", "level"]).withColumn("up_to", up_to).groupBy("measure")
            .agg(F.array(*[F.min(F.when(F.col("up_to") * SCORES >= F.col("customers") * k, F.col("value")))
                           for k in range(1, SCORES)]).alias("bounds"), F.max("value").alias("best")).collect())
    return {r["measure"]: [*r["bounds"], r["best"]] for r in rows}


def customer_value_scores(star: Star) -> DataFrame:
    """Every customer with a fact, scored from 1 to 5 by how recently, how often and for how
    much they bought.  The score is the fifth of all customers that do strictly worse;
    equal values share a score."""
    day = F.unix_date(F.to_date(F.col("date_sk").cast("string"), "yyyyMMdd"))
    customers = (star.fact.groupBy("customer_sk", "date_sk").agg(F.sum("price").alias("spent"))
                 .groupBy("customer_sk").agg(F.max(day).alias("last_day"), F.count("*").alias("purchase_days"),
                                             money(F.sum("spent")).alias("revenue")))
    bounds = score_bounds(customers)

    def score(measure: str):
        above = [(F.col(measure) > F.lit(b)).cast("int") for b in bounds.get(measure, [])[:-1]]
        return sum(above, F.lit(1))

    latest = int(bounds["last_day"][-1]) if bounds else None
    return (customers.join(star.dim_customer.select("customer_sk", "customer_id_nk", "generation_cohort"), "customer_sk")
            .select("customer_id_nk", "generation_cohort", (F.lit(latest).cast("int") - F.col("last_day")).alias("recency_days"),
                    "purchase_days", "revenue", score("last_day").alias("recency_score"),
                    score("purchase_days").alias("frequency_score"), score("revenue").alias("revenue_score")))


def first_purchase_retention(star: Star) -> DataFrame:
    """For the customers of each generation and month of first purchase: how many buy in each
    later month and for how much, months without buyers included."""
    monthly = star.fact.groupBy("customer_sk", month_sk().alias("month_sk")).agg(F.sum("price").alias("spent"))
    first = F.min("month_sk").over(Window.partitionBy("customer_sk"))
    active = (monthly.withColumn("first_sk", first)
              .withColumns({"first_month": month_date("first_sk"), "month": month_date("month_sk")})
              .join(star.dim_customer.select("customer_sk", "generation_cohort"), "customer_sk")
              .groupBy("generation_cohort", "first_month", "month")
              .agg(F.count("*").alias("active_customers"), F.sum("spent").alias("revenue")))
    # One row per cohort and pair of months from here on.
    since = F.months_between("month", "first_month").cast("int")
    last = F.max("month").over(Window.partitionBy(F.lit(1)))
    seen = active.withColumn("months_since", since).withColumn("last_month", last)
    span = F.sequence(F.lit(0), F.months_between("last_month", "first_month").cast("int"))
    every = seen.where("months_since = 0").select(
        "generation_cohort", "first_month", F.explode(span).alias("months_since"), F.col("active_customers").alias("new_customers"))
    return (every.unionByName(seen.drop("month", "last_month"), allowMissingColumns=True)
            .groupBy("generation_cohort", "first_month", "months_since")
            .agg(F.max("new_customers").alias("new_customers"), F.coalesce(F.sum("active_customers"), F.lit(0)).alias("active_customers"),
                 money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"))
            .select("generation_cohort", "first_month", "months_since", "new_customers", "active_customers",
                    (F.col("active_customers") / F.col("new_customers")).alias("retention_rate"), "revenue")
            .orderBy("generation_cohort", "first_month", "months_since"))
