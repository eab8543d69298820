"""The monthly growth report, kept up to date with each day's deliveries.

What is stored lets a new day be added without reading the sales of earlier ones: the report as
last published, and the customers already counted in each month.  Every update also records the
figures that it changed.  An update becomes visible by its marker, written last, so a stopped one
is simply done again from the first unpublished day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar import storage
from retailstar.functions.calendar import month_start
from retailstar.functions.money import growth_pct
from retailstar.plans.star import money

ROW = ["generation_cohort", "sales_month"]
VALUES = ["active_customers", "revenue", "previous_revenue", "growth_pct"]
REPORT = "generation_cohort string, sales_month date, active_customers long, revenue decimal(20,6), previous_revenue decimal(20,6), growth_pct decimal(20,2)"
BUYERS = "customer_id string, sales_month date"
REVISIONS = f"published_on date, {REPORT}, revenue_change decimal(20,6)"


class GrowthReport:
    """The report kept in ``folder``, which only one writer may update at a time."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def _updates(self) -> list[str]:
        """Folders of the published updates, named by number and last arrival day."""
        return [n.removesuffix(".done") for n in storage.list_names(self.spark, f"{self.folder}/published")]

    def _read(self, table: str, schema: str, updates: list[str]) -> DataFrame:
        root = f"{self.folder}/{table}"
        if not updates:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", root).parquet(*[f"{root}/update={u}" for u in updates]).drop("update")

    def published_until(self) -> dt.date | None:
        updates = self._updates()
        return dt.datetime.strptime(updates[-1][-8:], "%Y%m%d").date() if updates else None

    def report(self) -> DataFrame:
        """The report as last published."""
        return self._read("report", REPORT, self._updates()[-1:])

    def revisions(self) -> DataFrame:
        """Every figure as it was published, by the arrival day that changed it."""
        return self._read("revisions", REVISIONS, self._updates())

    def counted_buyers(self, months: list[dt.date]) -> DataFrame:
        """Customers already counted in the given months; other months are not read."""
        return self._read("buyers", BUYERS, self._updates()).where(F.col("sales_month").isin(months))

    def publish(self, sales: DataFrame, until: dt.date | None = None) -> int:
        """Publish the report after each arrival day not yet published, up to ``until``; returns
        the number of days.  ``sales``: ``arrival_day``, ``t_dat``, ``customer_id``,
        ``generation_cohort`` and ``price`` (one row per sale, or sums of a day)."""
        since = self.published_until()
        new = sales.where(F.col("generation_cohort").isNotNull())
        if since is not None:
            new = new.where(F.col("arrival_day") > F.lit(since))
        if until is not None:
            new = new.where(F.col("arrival_day") <= F.lit(until))
        day = F.col("arrival_day")
        work = f"{self.folder}/work/{len(storage.list_names(self.spark, f'{self.folder}/work')):06d}"
        new.groupBy("customer_id", *ROW[:1], month_start("t_dat").alias("sales_month"), "arrival_day").agg(
            money(F.sum("price")).alias("revenue")).write.parquet(work)
        new = self.spark.read.parquet(work)
        days = [r[0] for r in new.select(day).distinct().orderBy(day).collect()]
        if not days:
            return 0
        months = [r[0] for r in new.select("sales_month").distinct().collect()]
        buyers = (new.groupBy("customer_id", *ROW).agg(F.min(day).alias("arrival_day"))
                  .join(self.counted_buyers(months), ["customer_id", "sales_month"], "left_anti"))

        # Places of the days: 0 is the report as it stands.
        place = F.array_position(F.lit(days), day)
        gains = (new.select(*ROW, place.alias("place"), "revenue", F.lit(0).alias("active_customers"))
                 .unionByName(buyers.select(*ROW, place.alias("place"), F.lit(0).cast("decimal(20,6)").alias("revenue"), F.lit(1).alias("active_customers")))
                 .unionByName(self.report().select(*ROW, F.lit(0).alias("place"), "revenue", "active_customers"))
                 .groupBy(*ROW, "place").agg(F.sum("revenue").alias("revenue"), F.sum("active_customers").alias("active_customers")))
        in_time = Window.partitionBy(*ROW).orderBy("place")
        after = gains.select(*ROW, "place", F.coalesce(F.lead("place").over(in_time), F.lit(len(days) + 1)).alias("next"),
                             money(F.sum("revenue").over(in_time)).alias("revenue"), F.sum("active_customers").over(in_time).alias("active_customers"))
        # The whole report after each day: a row stays until the day that changes it.
        whole = after.withColumn("place", F.explode(F.sequence("place", F.col("next") - 1)))
        months_before = Window.partitionBy("generation_cohort", "place").orderBy("sales_month")
        whole = (whole.withColumn("previous_revenue", F.lag("revenue").over(months_before))
                 .withColumn("growth_pct", growth_pct("revenue", "previous_revenue", "decimal(20,2)")))
        now = F.struct(*VALUES)
        whole = whole.withColumn("before", F.lag(now).over(in_time))
        changed = whole.where((F.col("place") > 0) & (F.isnull("before") | ~now.eqNullSafe(F.col("before"))))
        changed = changed.select(F.element_at(F.lit(days), F.col("place").cast("int")).alias("published_on"), *ROW, *VALUES,
                                 money(F.col("revenue") - F.coalesce("before.revenue", F.lit(0))).alias("revenue_change"))

        update = f"{len(self._updates()):06d}-{days[-1]:%Y%m%d}"
        for table, rows in [("revisions", changed), ("report", whole.where(F.col("place") == len(days)).select(*ROW, *VALUES))]:
            rows.write.mode("overwrite").parquet(f"{self.folder}/{table}/update={update}")
        (buyers.select("customer_id", "sales_month").repartition("sales_month", F.pmod(F.xxhash64("customer_id"), F.lit(16)))
         .write.mode("overwrite").partitionBy("sales_month").parquet(f"{self.folder}/buyers/update={update}"))
        storage.touch(self.spark, f"{self.folder}/published/{update}.done")
        return len(days)
