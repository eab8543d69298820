"""Customer history, stored activity, and reports that deliveries keep up to date (rows made up for the tests)."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailstar import jobs, storage
from retailstar.plans.activity import active_customers_between, activity_summary, rolling_active_customers
from retailstar.plans.growth_updates import GrowthReport
from retailstar.plans.history import customer_versions, split_conflicts

from tests.conftest import data_dir
from tests.fixtures import purchases

D = dt.date
UPDATE = "delivered_on date, customer_id string, age double, club_member_status string, fashion_news_frequency string, postal_code string"


def test_versions_follow_changes_only(spark):
    dim = spark.createDataFrame([(1, "c1", 24, "Gen Z", "ACTIVE", None, "p")],
                                "customer_sk long, customer_id_nk string, age int, generation_cohort string, club_member_status string, fashion_news_frequency string, postal_code string")
    rows = [(D(2019, 1, 7), "c1", 24.0, "ACTIVE", None, "p"),  # changes nothing
            (D(2019, 1, 14), "c1", 25.0, "ACTIVE", None, "p"), (D(2019, 1, 14), "c1", 25.0, "ACTIVE", None, "p"),  # delivered twice
            (D(2019, 1, 21), "c1", 90.0, "ACTIVE", None, "p"), (D(2019, 1, 21), "c1", 91.0, "ACTIVE", None, "p"),  # conflict
            (D(2019, 1, 21), "c2", None, None, None, None), (D(2019, 1, 21), "c3", 40.5, None, None, None), (D(2019, 1, 28), "c3", 40.0, None, None, "q")]
    usable, conflicts = split_conflicts(spark.createDataFrame(rows, UPDATE))
    assert {(r.customer_id, r.age) for r in conflicts.collect()} == {("c1", 90.0), ("c1", 91.0)}
    found = {(r.customer_id_nk, r.version): (r.valid_from, r.valid_to, r.age, r.generation_cohort) for r in customer_versions(dim, usable).collect()}
    assert found == {("c1", 1): (None, D(2019, 1, 14), 24, "Gen Z"), ("c1", 2): (D(2019, 1, 14), None, 25, "Millennial"),
                     ("c2", 1): (D(2019, 1, 21), None, 40, "Gen X"),  # age from the delivery's only other one
                     ("c3", 1): (D(2019, 1, 21), D(2019, 1, 28), 40, "Gen X"), ("c3", 2): (D(2019, 1, 28), None, 40, "Millennial")}


def test_sales_by_version_add_up_to_the_warehouse(spark):
    found = jobs.customer_history_sales_job(spark, data_dir("sf0.001"))
    facts = jobs.history_star(spark, data_dir("sf0.001")).fact
    assert found.agg(F.sum("lines"), F.sum("revenue")).first() == facts.agg(F.count("*"), F.sum("price")).first()


def test_active_customers_of_any_period(spark):
    star = jobs.history_star(spark, data_dir("sf0.001"))
    summary = activity_summary(star).persist()
    facts = (star.fact.join(star.dim_customer, "customer_sk").join(star.dim_channel, "channel_sk")
             .select("date_sk", "generation_cohort", "customer_sk", "sales_channel_id").collect())
    draw = random.Random(2)
    for _ in range(6):
        first = D(2018, 9, 1) + dt.timedelta(days=draw.randint(0, 700))
        last = first + dt.timedelta(days=draw.choice([0, 6, 40, 800]))
        inside = [r for r in facts if f"{first:%Y%m%d}" <= str(r.date_sk) <= f"{last:%Y%m%d}"]
        expected = {c: (len({r.customer_sk for r in inside if r.generation_cohort == c}),
                        len({r.customer_sk for r in inside if r.generation_cohort == c and r.sales_channel_id == 2})) for c in {r.generation_cohort for r in inside}}
        got = {r.generation_cohort: (r.active_customers, r.online_customers) for r in active_customers_between(summary, first, last).collect()}
        assert {c: n for c, n in got.items() if n[0]} == expected
    assert rolling_active_customers(summary.where("day is null")).collect() == []
    summary.unpersist()


def sale(arrived: dt.date, sold: dt.date, customer: str, price: str, cohort: str | None = "Gen X") -> tuple:
    return arrived, sold, customer, cohort, Decimal(price)


SALES = [sale(D(2019, 1, 2), D(2019, 1, 1), "a", "2"), sale(D(2019, 2, 3), D(2019, 2, 1), "a", "3"), sale(D(2019, 2, 3), D(2019, 2, 1), "g", "9", None),
         sale(D(2019, 2, 9), D(2019, 1, 5), "b", "4"), sale(D(2019, 2, 9), D(2019, 1, 6), "a", "0"),  # late: January and what follows from it
         sale(D(2019, 3, 1), D(2018, 12, 31), "a", "1"), sale(D(2019, 3, 1), D(2019, 1, 31), "b", "6")]
# published_on, month, customers, revenue, previous, growth, change; worked out by hand
REVISIONS = [(D(2019, 1, 2), 1, 1, 2, None, None, 2), (D(2019, 2, 3), 2, 1, 3, 2, 50, 3), (D(2019, 2, 9), 1, 2, 6, None, None, 4), (D(2019, 2, 9), 2, 1, 3, 6, -50, 0),
             (D(2019, 3, 1), 1, 2, 12, 1, 1100, 6), (D(2019, 3, 1), 2, 1, 3, 12, -75, 0), (D(2019, 3, 1), 12, 1, 1, None, None, 1)]


@pytest.mark.parametrize("stops", [[], [D(2019, 1, 2), D(2019, 2, 5)]])
def test_growth_report_records_what_late_lines_change(spark, scratch, monkeypatch, stops):
    report = GrowthReport(spark, f"{scratch}/growth")
    sales = spark.createDataFrame(SALES, "arrival_day date, t_dat date, customer_id string, generation_cohort string, price decimal(10,6)")
    for until in stops:
        with monkeypatch.context() as broken:  # the first try stops before it is published
            broken.setattr(storage, "touch", lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                report.publish(sales, until)
        assert report.publish(sales, until) == 1
    assert report.publish(sales) == 4 - len(stops) and report.publish(sales) == 0
    found = sorted((r.published_on, r.sales_month.month, r.active_customers, r.revenue, r.previous_revenue, r.growth_pct, r.revenue_change)
                   for r in report.revisions().collect())
    assert found == sorted(REVISIONS, key=lambda r: r[:2])
    assert {r.sales_month.month: r.revenue for r in report.report().collect()} == {12: 1, 1: 12, 2: 3}


def test_growth_update_reads_the_buyers_of_its_months_only(spark, scratch):
    report = GrowthReport(spark, f"{scratch}/growth")
    report.publish(spark.createDataFrame(SALES, "arrival_day date, t_dat date, customer_id string, generation_cohort string, price decimal(10,6)"))
    january = report.counted_buyers([D(2019, 1, 1)])
    assert {r.customer_id for r in january.collect()} == {"a", "b"}
    plan = january._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(sales_month" in plan and "2019-01-01" in plan
