"""Steps that read every purchase line neither sort the lines by customer, since one customer may
hold a tenth of them, nor carry the long customer ids further than needed."""

from pyspark.sql import functions as F

from retailstar.jobs import arrived_sales, purchase_line_validation_job
from retailstar.operators.dimensions import batch_buyers
from retailstar.operators.facts import LINE_VALUES, resolve_facts, with_sale_ids
from retailstar.operators.merge import type1_upsert
from retailstar.plans.best_sellers import trending_articles
from retailstar.plans.history import customer_versions, sales_by_version
from retailstar.plans.star import Star
from retailstar.operators.validation import validate_lines
from retailstar.plans.load import STAGED_FACT_COLUMNS
from retailstar.plans.warehouse import Warehouse
from tests import fixtures


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def shuffled_plan(spark, df) -> str:
    """The plan as if every table were too large to send to all tasks."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(limit, before)


def test_validation_does_not_sort_lines(spark):
    checked = validate_lines(fixtures.purchases(spark), fixtures.shoppers(spark), fixtures.articles(spark))
    plan = final_plan(checked)
    assert "ShuffledHashJoin [customer_id" in plan and "Sort [" not in plan
    assert {r["customer_id"] for r in checked.where("reason is not null").collect()} == {"c9"}


def test_large_lookups_do_not_sort_lines(spark, scratch):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    Warehouse(spark, scratch)
    spark.conf.set(limit, "-1")  # as if every table were too large to send to all tasks
    try:
        found = fixtures.purchases(spark).join(fixtures.shoppers(spark), "customer_id").select("customer_id", "price", "age")
        plan = final_plan(found)
    finally:
        spark.conf.set(limit, before)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan


def test_sale_ids_follow_the_customer_id_without_carrying_it(spark):
    customers = spark.createDataFrame([(f"c{i}", 100 - i) for i in range(1, 9)], "customer_id_nk string, customer_sk long")
    articles = spark.createDataFrame([(f"{i:010d}", i) for i in range(1, 7)], "article_id_nk string, article_sk long")
    channels = spark.createDataFrame([(1, 1), (2, 2)], "sales_channel_id int, channel_sk long")
    # Enough lines of one day that several share a bucket.
    lines = (fixtures.purchases(spark).crossJoin(spark.range(400).withColumnRenamed("id", "n"))
             .withColumn("price", F.col("n") / 1000).withColumn("t_dat", F.lit("2019-05-01").cast("date")).drop("n"))
    facts = resolve_facts(lines, customers, articles, channels)
    assert "customer_id" not in STAGED_FACT_COLUMNS
    rows = with_sale_ids(facts).select("sale_id", *LINE_VALUES).orderBy("sale_id").collect()
    assert len({r["sale_id"] for r in rows}) == len(rows) == 13 * 400
    for one, two in zip(rows, rows[1:]):
        if one["sale_id"] >> 32 == two["sale_id"] >> 32:
            assert tuple(one[1:]) <= tuple(two[1:])


def test_rejected_and_clean_lines_are_stored_apart(spark, scratch):
    fixtures.purchases(spark).write.parquet(f"{scratch}/purchases.parquet")
    fixtures.shoppers(spark).write.parquet(f"{scratch}/shoppers.parquet")
    fixtures.articles(spark).write.parquet(f"{scratch}/articles.parquet")
    rejected = purchase_line_validation_job(spark, scratch)
    assert [(r["customer_id"], r["reason"]) for r in rejected.collect()] == [("c9", "unknown_customer")]
    clean = rejected.inputFiles()[0].rpartition("/quarantine/")[0] + "/clean"
    assert spark.read.parquet(clean).count() == len(fixtures.SALES) - 1


CUSTOMERS = "customer_sk long, customer_id_nk string, age int, generation_cohort string, club_member_status string, fashion_news_frequency string, postal_code string"


def test_lines_meet_the_customers_by_hash(spark):
    customers = spark.createDataFrame([(f"c{i}", i) for i in range(1, 9)], "customer_id_nk string, customer_sk long")
    articles = spark.createDataFrame([(f"{i:010d}", i) for i in range(1, 7)], "article_id_nk string, article_sk long")
    channels = spark.createDataFrame([(1, 1), (2, 2)], "sales_channel_id int, channel_sk long")
    facts = resolve_facts(fixtures.purchases(spark), customers, articles, channels).select(*STAGED_FACT_COLUMNS)
    assert "hashpartitioning(customer_id" not in shuffled_plan(spark, facts)


def test_buyers_are_found_by_hash(spark):
    lines = fixtures.purchases(spark).unionByName(fixtures.purchases(spark).limit(1).withColumn("customer_id", F.lit(None).cast("string")))
    buyers = batch_buyers(lines, fixtures.shoppers(spark))
    assert "hashpartitioning(customer_id" not in shuffled_plan(spark, buyers)
    known = {r["customer_id"] for r in fixtures.shoppers(spark).collect()}
    assert {r["customer_id"] for r in buyers.collect()} == known & {r["customer_id"] for r in lines.collect()}


def test_upsert_joins_the_stored_rows_once(spark):
    stored = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "sk long, nk string, c string")
    merged = type1_upsert(stored, spark.createDataFrame([("b", None), ("d", "z")], "nk string, c string"), "nk", "sk", ["c"], check=False)
    assert {tuple(r) for r in merged.collect()} == {(1, "a", "x"), (2, "b", None), (3, "d", "z")}
    assert "FullOuter" not in shuffled_plan(spark, merged) and "RightOuter" not in shuffled_plan(spark, merged)


def test_growth_report_takes_short_customer_keys(spark, scratch):
    for name, table in [("purchases", fixtures.purchases), ("shoppers", fixtures.shoppers), ("articles", fixtures.articles)]:
        table(spark).write.parquet(f"{scratch}/{name}.parquet")
    assert all(r["customer_id"].isdigit() for r in arrived_sales(spark, scratch).collect())


def test_days_of_sales_meet_the_versions_by_surrogate_key(spark):
    dim = spark.createDataFrame([(7, "c1", 24, "Gen Z", None, None, None)], CUSTOMERS)
    updates = spark.createDataFrame([("2019-05-02", "c1", 60.0), ("2019-05-02", "c2", 30.0)], "day string, customer_id string, age double").select(
        F.to_date("day").alias("delivered_on"), "customer_id", "age", *[F.lit(None).cast("string").alias(c) for c in ("club_member_status", "fashion_news_frequency", "postal_code")])
    fact = spark.createDataFrame([(20190501, 7, 1.0), (20190502, 7, 2.0), (20190503, 7, 4.0)], "date_sk int, customer_sk long, price double").withColumn("price", F.col("price").cast("decimal(10,6)"))
    found = sales_by_version(customer_versions(dim, updates), Star(fact, None, dim, None, None))
    assert {(r["customer_id_nk"], r["version"], r["lines"], int(r["revenue"])) for r in found.collect()} == {("c1", 1, 1, 1), ("c1", 2, 2, 6), ("c2", 1, 0, 0)}
    window = next(line for line in shuffled_plan(spark, found).splitlines() if "Window [last(version" in line)
    assert "], [customer_sk" in window


def test_best_sellers_do_not_repeat_the_summary_for_each_day(spark):
    summary = spark.createDataFrame([("2019-05-01", 1, 3), ("2019-05-03", 2, 1), ("2019-05-05", None, 2)], "day string, article_sk long, revenue int").select(
        F.to_date("day").alias("day"), "article_sk", F.col("revenue").cast("decimal(20,6)").alias("revenue"))
    names = spark.createDataFrame([(1, "one"), (2, "two")], "article_sk long, article_id_nk string")
    found = trending_articles(summary, names, days=3)
    assert {(r["as_of"].day, r["article_id_nk"], r["revenue_est"], int(r["window_revenue"])) for r in found.collect()} == {
        (1, "one", 3.0, 3), (3, "one", 3.0, 4), (3, "two", 1.0, 4), (5, "two", 1.0, 3)}
    assert "sequence(day" not in shuffled_plan(spark, found)
