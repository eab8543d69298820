"""The analysis reports on the star schema.

Each report is a function from a ``Star`` to a DataFrame with a declared column order
and a deterministic sort.  Money is exact: prices are decimal(10,6) and sums
decimal(20,6); averages are decimal(14,10).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.money import growth_pct
from retailstar.functions.text import clean_department, main_tone, title_case, trim_spaces, upper_trimmed
from retailstar.plans.star import Star, cohort_totals, money, month_date, month_sk
from retailstar.schemas import MONEY_AVG_TYPE


def _by_customer_month(star: Star) -> DataFrame:
    """Facts rolled up to (customer, month): revenue and lines."""
    return (star.fact.groupBy("customer_sk", month_sk().alias("month_sk"))
            .agg(F.sum("price").alias("rev"), F.count(F.lit(1)).alias("n")))


def _growth(df: DataFrame, partition: list[str], order: list[str]) -> DataFrame:
    """Previous row's revenue in the partition (skipped periods are not filled) and the
    percentage change."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn("previous_revenue", money(F.lag("revenue").over(w)))
            .withColumn("growth_pct", growth_pct("revenue", "previous_revenue")))


def monthly_growth(star: Star) -> DataFrame:
    """Month-over-month revenue growth and active buyers per generation cohort.

    Facts are rolled up per (customer, month) first, so each row then counts one active
    customer and no distinct count is needed after the join.
    """
    per_cohort = (_by_customer_month(star).join(star.cohorts(), "customer_sk")
                  .groupBy("month_sk", "generation_cohort")
                  .agg(F.count(F.lit(1)).alias("active_customers"), money(F.sum("rev")).alias("revenue")))
    out = _growth(per_cohort, ["generation_cohort"], ["month_sk"])
    return (out.select(month_date().alias("sales_month"), "generation_cohort",
                       F.col("active_customers").cast("long").alias("active_customers"),
                       "revenue", "previous_revenue", "growth_pct")
            .orderBy(F.asc_nulls_last("generation_cohort"), F.desc("sales_month")))


def _by_article(star: Star) -> DataFrame:
    return star.fact.groupBy("article_sk").agg(F.sum("price").alias("rev"), F.count(F.lit(1)).alias("n"))


def product_performance(star: Star, min_count: int = 50) -> DataFrame:
    """Mean price, revenue and volume per normalised product group and type; only groups
    with more than ``min_count`` sales.  Null groups are left out, a null type is a group."""
    arts = (star.dim_article.where(F.col("product_group_name").isNotNull())
            .select("article_sk",
                    upper_trimmed("product_group_name").alias("product_group"),
                    title_case(trim_spaces("product_type_name")).alias("product_type")))
    grouped = (_by_article(star).join(arts, "article_sk")
               .groupBy("product_group", "product_type")
               .agg(money(F.sum("rev")).alias("revenue"), F.sum("n").cast("long").alias("sales_count")))
    avg = (F.col("revenue") / F.col("sales_count").cast("decimal(20,0)")).cast(MONEY_AVG_TYPE)
    return (grouped.where(F.col("sales_count") > min_count)
            .select("product_group", "product_type", avg.alias("avg_price"), "revenue", "sales_count")
            .orderBy(F.desc("revenue"), F.asc_nulls_last("product_group"), F.asc_nulls_last("product_type")))


def catalogue_cleanup(dim_article: DataFrame, limit: int | None = None) -> DataFrame:
    """Articles with a colour: main colour tone and the department name without special
    characters, ordered by natural key.  Every such article is returned unless ``limit``
    asks for a preview of the first ``limit`` keys."""
    out = (dim_article.where(F.col("colour_group_name").isNotNull())
           .select("article_id_nk", "colour_group_name", "department_name",
                   main_tone("colour_group_name").alias("main_tone"),
                   clean_department("department_name").alias("clean_department"))
           .orderBy("article_id_nk"))
    return out if limit is None else out.limit(limit)


def _cohort_type_totals(star: Star) -> DataFrame:
    """Revenue and lines per (cohort, upper-cased trimmed product type), non-null cohorts."""
    types = star.dim_article.select("article_sk", upper_trimmed("product_type_name").alias("product_type"))
    return cohort_totals(star, types, "product_type").select(
        "generation_cohort", "product_type", money("rev").alias("revenue"), F.col("n").cast("long").alias("sales_count"))


def top_products_by_cohort(star: Star, k: int = 3) -> DataFrame:
    """Top ``k`` product types by revenue per cohort; ties share a dense rank, so a
    cohort may return more than ``k`` rows, and a null type can rank."""
    w = Window.partitionBy("generation_cohort").orderBy(F.desc("revenue"))
    ranked = _cohort_type_totals(star).withColumn("revenue_rank", F.dense_rank().over(w).cast("int"))
    return (ranked.where(F.col("revenue_rank") <= k)
            .select("generation_cohort", "product_type", "revenue", "revenue_rank")
            .orderBy("generation_cohort", "revenue_rank", F.asc_nulls_last("product_type")))


def top_products_by_volume(star: Star, k: int = 3) -> DataFrame:
    """Top ``k`` product types per cohort by number of items sold (dense rank, ties kept)."""
    w = Window.partitionBy("generation_cohort").orderBy(F.desc("sales_count"))
    ranked = _cohort_type_totals(star).withColumn("volume_rank", F.dense_rank().over(w).cast("int"))
    return (ranked.where(F.col("volume_rank") <= k)
            .select("generation_cohort", "product_type", "sales_count", "revenue", "volume_rank")
            .orderBy("generation_cohort", "volume_rank", F.asc_nulls_last("product_type")))


def ytd_revenue_by_channel(star: Star) -> DataFrame:
    """Monthly and year-to-date revenue per year, cohort and sales channel; the running
    total restarts each year and months without sales have no row."""
    per = star.fact.groupBy("customer_sk", month_sk().alias("month_sk"), "channel_sk").agg(F.sum("price").alias("rev"))
    grouped = (per.join(star.cohorts(), "customer_sk")
               .join(star.dim_channel.select("channel_sk", "sales_channel_id"), "channel_sk")
               .groupBy("month_sk", "generation_cohort", "sales_channel_id")
               .agg(money(F.sum("rev")).alias("revenue")))
    dated = grouped.select(F.floor(F.col("month_sk") / 100).cast("int").alias("year"),
                           F.pmod("month_sk", F.lit(100)).cast("int").alias("month"),
                           "generation_cohort", "sales_channel_id", "revenue")
    w = (Window.partitionBy("year", "generation_cohort", "sales_channel_id").orderBy("month")
         .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (dated.withColumn("ytd_revenue", money(F.sum("revenue").over(w)))
            .orderBy(F.desc("year"), F.desc("month"), "generation_cohort", "sales_channel_id"))


def quarterly_revenue_by_cohort(star: Star) -> DataFrame:
    """Revenue and buyers per (year, quarter, cohort) with change against the cohort's
    previous quarter having a row."""
    q = (F.floor(F.col("date_sk") / 10000) * 10 + F.floor((F.pmod(F.floor(F.col("date_sk") / 100), F.lit(100)) - 1) / 3) + 1)
    per = star.fact.groupBy("customer_sk", q.cast("int").alias("q_sk")).agg(F.sum("price").alias("rev"))
    grouped = (per.join(star.cohorts(), "customer_sk")
               .groupBy("q_sk", "generation_cohort")
               .agg(money(F.sum("rev")).alias("revenue"), F.count(F.lit(1)).cast("long").alias("active_customers")))
    out = _growth(grouped, ["generation_cohort"], ["q_sk"])
    return (out.select(F.floor(F.col("q_sk") / 10).cast("int").alias("year"),
                       F.pmod("q_sk", F.lit(10)).cast("int").alias("quarter"),
                       "generation_cohort", "revenue", "active_customers", "previous_revenue", "growth_pct")
            .orderBy("generation_cohort", "year", "quarter"))


def product_type_monthly_growth(star: Star) -> DataFrame:
    """Month-over-month revenue change per upper-cased trimmed product type."""
    per = star.fact.groupBy("article_sk", month_sk().alias("month_sk")).agg(
        F.sum("price").alias("rev"), F.count(F.lit(1)).alias("n"))
    types = star.dim_article.select("article_sk", upper_trimmed("product_type_name").alias("product_type"))
    grouped = (per.join(types, "article_sk").groupBy("month_sk", "product_type")
               .agg(money(F.sum("rev")).alias("revenue"), F.sum("n").cast("long").alias("sales_count")))
    out = _growth(grouped, ["product_type"], ["month_sk"])
    return (out.select(month_date().alias("sales_month"), "product_type", "revenue", "sales_count",
                       "previous_revenue", "growth_pct")
            .orderBy(F.asc_nulls_last("product_type"), "sales_month"))


def department_revenue(star: Star) -> DataFrame:
    """Revenue, volume and distinct articles sold per cleaned department name; departments
    whose cleaned names coincide merge, a null department is its own group."""
    arts = star.dim_article.select("article_sk", "article_id_nk",
                                   clean_department("department_name").alias("clean_department"))
    return (_by_article(star).join(arts, "article_sk").groupBy("clean_department")
            .agg(money(F.sum("rev")).alias("revenue"), F.sum("n").cast("long").alias("sales_count"),
                 F.count_distinct("article_id_nk").cast("long").alias("articles_sold"))
            .orderBy(F.desc("revenue"), F.asc_nulls_last("clean_department")))


def customer_purchase_summary(star: Star, online_channel: int = 2) -> DataFrame:
    """Per customer with a fact: lines, spend, active days, first and last purchase date,
    lines on the online channel and the current cohort.  Rolled up per (customer, day)
    first, so the hot account is a few hundred rows by the time it is joined."""
    online = star.dim_channel.select("channel_sk", (F.col("sales_channel_id") == online_channel).alias("online"))
    per_day = (star.fact.join(online, "channel_sk")
               .groupBy("customer_sk", "date_sk")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("rev"),
                    F.count_if(F.col("online")).alias("online_n")))
    dates = star.dim_date.select("date_sk", "full_date")
    per_customer = (per_day.join(dates, "date_sk").groupBy("customer_sk")
                    .agg(F.sum("n").cast("long").alias("lines"), money(F.sum("rev")).alias("revenue"),
                         F.count(F.lit(1)).cast("long").alias("active_days"),
                         F.min("full_date").alias("first_date"), F.max("full_date").alias("last_date"),
                         F.sum("online_n").cast("long").alias("online_lines")))
    cust = star.dim_customer.select("customer_sk", "customer_id_nk", "generation_cohort")
    return (per_customer.join(cust, "customer_sk")
            .select("customer_id_nk", "generation_cohort", "lines", "revenue", "active_days",
                    "first_date", "last_date", "online_lines")
            .orderBy("customer_id_nk"))


def season_revenue_by_cohort(star: Star) -> DataFrame:
    """Revenue, buyers and lines per (year, season, cohort) using the date dimension's
    season; January and December of one year share that year's winter row."""
    seasons = star.dim_date.select("date_sk", "year", "season")
    per_season = (star.fact.select("date_sk", "customer_sk", "price").join(seasons, "date_sk").groupBy("customer_sk", "year", "season")
                  .agg(F.sum("price").alias("rev"), F.count(F.lit(1)).alias("n")))
    return (per_season.join(star.cohorts(), "customer_sk")
            .groupBy("year", "season", "generation_cohort")
            .agg(money(F.sum("rev")).alias("revenue"), F.count(F.lit(1)).cast("long").alias("active_customers"),
                 F.sum("n").cast("long").alias("sales_count"))
            .orderBy("year", "season", "generation_cohort"))


def monthly_channel_activity(star: Star) -> DataFrame:
    """Active buyers, lines and revenue per month and sales channel."""
    per = star.fact.groupBy("customer_sk", month_sk().alias("month_sk"), "channel_sk").agg(
        F.sum("price").alias("rev"), F.count(F.lit(1)).alias("n"))
    return (per.join(star.dim_channel.select("channel_sk", "sales_channel_id"), "channel_sk")
            .groupBy("month_sk", "sales_channel_id")
            .agg(F.count(F.lit(1)).cast("long").alias("active_customers"),
                 F.sum("n").cast("long").alias("sales_count"), money(F.sum("rev")).alias("revenue"))
            .select(month_date().alias("sales_month"), "sales_channel_id", "active_customers",
                    "sales_count", "revenue")
            .orderBy("sales_month", "sales_channel_id"))


def channel_share_by_cohort_month(star: Star, store_channel: int = 1, online_channel: int = 2) -> DataFrame:
    """Store, online and total revenue per month and cohort, and the online share."""
    per = star.fact.groupBy("customer_sk", month_sk().alias("month_sk"), "channel_sk").agg(F.sum("price").alias("rev"))
    joined = (per.join(star.cohorts(), "customer_sk")
              .join(star.dim_channel.select("channel_sk", "sales_channel_id"), "channel_sk"))
    zero = F.lit(0).cast("decimal(20,6)")
    grouped = joined.groupBy("month_sk", "generation_cohort").agg(
        money(F.coalesce(F.sum(F.when(F.col("sales_channel_id") == store_channel, F.col("rev"))), zero)).alias("store_revenue"),
        money(F.coalesce(F.sum(F.when(F.col("sales_channel_id") == online_channel, F.col("rev"))), zero)).alias("online_revenue"),
        money(F.sum("rev")).alias("total_revenue"))
    share = F.when(F.col("total_revenue") != 0,
                   F.col("online_revenue").cast("double") / F.col("total_revenue").cast("double"))
    return (grouped.select(month_date().alias("sales_month"), "generation_cohort", "store_revenue",
                           "online_revenue", "total_revenue", share.alias("online_share"))
            .orderBy("sales_month", "generation_cohort"))


def monthly_retention_rate(star: Star) -> DataFrame:
    """Share of last calendar month's buyers of a cohort who buy again this month.

    Each (customer, month) with a fact is marked active in that month and "was active
    last month" in the next; one aggregation per (customer, month) then per (month,
    cohort) counts both, with no self join.  Months run up to the star's last month.
    """
    idx = (F.floor(F.col("date_sk") / 10000) * 12 + F.pmod(F.floor(F.col("date_sk") / 100), F.lit(100)) - 1)
    active = star.fact.select("customer_sk", idx.cast("int").alias("m")).distinct()
    last = star.fact.agg(F.max("date_sk").alias("d")).first()["d"]
    if last is None:
        return _empty_retention(star)
    last_m = (last // 10000) * 12 + (last // 100) % 100 - 1
    marks = (active.select("customer_sk", "m", F.lit(1).alias("cur"), F.lit(0).alias("prev"))
             .unionByName(active.select("customer_sk", (F.col("m") + 1).alias("m"), F.lit(0).alias("cur"),
                                        F.lit(1).alias("prev")))
             .where(F.col("m") <= F.lit(last_m))
             .groupBy("customer_sk", "m").agg(F.max("cur").alias("cur"), F.max("prev").alias("prev")))
    per = (marks.join(star.cohorts(), "customer_sk").groupBy("m", "generation_cohort")
           .agg(F.sum("prev").cast("long").alias("previous_active"),
                F.sum(F.col("prev") * F.col("cur")).cast("long").alias("retained"))
           .where(F.col("previous_active") > 0))
    month = F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.pmod("m", F.lit(12)) + 1).cast("int"), F.lit(1))
    return (per.select(month.alias("sales_month"), "generation_cohort", "previous_active", "retained",
                       (F.col("retained").cast("double") / F.col("previous_active").cast("double")).alias("retention_rate"))
            .orderBy("generation_cohort", "sales_month"))


def _empty_retention(star: Star) -> DataFrame:
    spark = star.fact.sparkSession
    return spark.createDataFrame([], "sales_month date, generation_cohort string, previous_active bigint, "
                                     "retained bigint, retention_rate double")


def growth_extremes_by_cohort(growth: DataFrame) -> DataFrame:
    """From monthly growth rows: per cohort, the month with the largest growth ('rise')
    and the smallest ('fall'); ties go to the earliest month."""
    rows = growth.where(F.col("growth_pct").isNotNull())
    rise = Window.partitionBy("generation_cohort").orderBy(F.desc("growth_pct"), F.asc("sales_month"))
    fall = Window.partitionBy("generation_cohort").orderBy(F.asc("growth_pct"), F.asc("sales_month"))
    picked = (rows.withColumn("_r", F.row_number().over(rise)).withColumn("_f", F.row_number().over(fall))
              .where((F.col("_r") == 1) | (F.col("_f") == 1)))
    out = (picked.where(F.col("_r") == 1).select("generation_cohort", F.lit("rise").alias("direction"),
                                                  "sales_month", "growth_pct")
           .unionByName(picked.where(F.col("_f") == 1).select("generation_cohort", F.lit("fall").alias("direction"),
                                                               "sales_month", "growth_pct")))
    return out.orderBy("generation_cohort", "direction")


def cohort_shift(star: Star, updated_customers: DataFrame) -> DataFrame:
    """Customers and revenue per (cohort before, cohort after) when the star's customer
    dimension is replaced by ``updated_customers``.  Customers are matched by natural key;
    one missing from the updated dimension has a null cohort after."""
    per_customer = star.fact.groupBy("customer_sk").agg(F.sum("price").alias("rev"))
    before = star.dim_customer.select("customer_sk", "customer_id_nk", F.col("generation_cohort").alias("cohort_before"))
    after = updated_customers.select("customer_id_nk", F.col("generation_cohort").alias("cohort_after"))
    return (per_customer.join(before, "customer_sk").join(after, "customer_id_nk", "left")
            .groupBy("cohort_before", "cohort_after")
            .agg(F.count(F.lit(1)).cast("long").alias("customers"), money(F.sum("rev")).alias("revenue"))
            .orderBy(F.asc_nulls_last("cohort_before"), F.asc_nulls_last("cohort_after")))


def group_revenue_by_cohort_channel(star: Star) -> DataFrame:
    """Revenue, volume and revenue share per (cohort, sales channel, normalised product
    group): which garment groups carry each generation's spending in store and online.
    Non-null cohorts; a null group is its own row."""
    groups = star.dim_article.select("article_sk", upper_trimmed("product_group_name").alias("product_group"))
    grouped = (cohort_totals(star, groups, "product_group", "channel_sk")
               .join(star.dim_channel.select("channel_sk", "sales_channel_id"), "channel_sk")
               .groupBy("generation_cohort", "sales_channel_id", "product_group")
               .agg(money(F.sum("rev")).alias("revenue"), F.sum("n").cast("long").alias("sales_count")))
    total = money(F.sum("revenue").over(Window.partitionBy("generation_cohort", "sales_channel_id")))
    share = F.when(total != 0, F.col("revenue").cast("double") / total.cast("double"))
    return (grouped.withColumn("revenue_share", share)
            .orderBy("generation_cohort", "sales_channel_id", F.desc("revenue"), F.asc_nulls_last("product_group")))


def new_vs_returning_customers(star: Star) -> DataFrame:
    """Per month and cohort: buyers whose first purchase in the star falls in that month
    (new) against buyers who bought before (returning), with the revenue of each group.
    The first month is found over the (customer, month) roll-up, at most a few dozen
    rows per customer, so the per-customer window is never skewed."""
    per = _by_customer_month(star)
    first = Window.partitionBy("customer_sk")
    marked = per.withColumn("is_new", F.col("month_sk") == F.min("month_sk").over(first))
    zero = F.lit(0).cast("decimal(20,6)")
    return (marked.join(star.cohorts(), "customer_sk")
            .groupBy("month_sk", "generation_cohort")
            .agg(F.count_if(F.col("is_new")).cast("long").alias("new_customers"),
                 F.count_if(~F.col("is_new")).cast("long").alias("returning_customers"),
                 money(F.coalesce(F.sum(F.when(F.col("is_new"), F.col("rev"))), zero)).alias("new_revenue"),
                 money(F.coalesce(F.sum(F.when(~F.col("is_new"), F.col("rev"))), zero)).alias("returning_revenue"))
            .select(month_date().alias("sales_month"), "generation_cohort", "new_customers", "returning_customers",
                    "new_revenue", "returning_revenue")
            .orderBy("generation_cohort", "sales_month"))
