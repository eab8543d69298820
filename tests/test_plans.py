"""Physical plans: pruning reaches the scans and no Python runs in the jobs."""

import datetime as dt

from retailstar import jobs
from retailstar.plans import dashboard, reports

from tests.conftest import data_dir


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark):
    src = data_dir("sf0.001")
    star = jobs.standard_star(spark, src)
    for df in [reports.monthly_growth(star), reports.product_performance(star), reports.top_products_by_cohort(star),
               reports.ytd_revenue_by_channel(star), dashboard.tone_breakdown(star),
               jobs.csv_landing_extract_job(spark, src), jobs.customer_sample_job(spark, src)]:
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_slice_prunes_fact_partitions(spark):
    star = jobs.standard_star(spark, data_dir("sf0.001"))
    df = dashboard.sliced_kpis(star, dt.date(2019, 3, 1), dt.date(2019, 3, 31), ())
    plan = plan_of(df)
    assert "PartitionFilters: [isnotnull(date_sk" in plan and "20190301" in plan


def test_report_reads_only_needed_columns(spark):
    star = jobs.standard_star(spark, data_dir("sf0.001"))
    plan = plan_of(reports.monthly_growth(star))
    assert "ReadSchema: struct<customer_sk:bigint,price:decimal(10,6)>" in plan


def test_cohort_slices_join_customers_after_the_roll_up(spark):
    star = jobs.standard_star(spark, data_dir("sf0.001"))
    for report in (dashboard.sliced_kpis, dashboard.sliced_monthly_growth, dashboard.sliced_ytd_revenue, dashboard.sliced_top_products):
        plan = report(star)._jdf.queryExecution().optimizedPlan().toString().splitlines()
        depth = lambda line: len(line) - len(line.lstrip(" :+-"))
        facts = next(i for i, line in enumerate(plan) if "Relation" in line and "date_sk" in line and "price" in line)
        above, level = [], depth(plan[facts])
        for line in reversed(plan[:facts]):
            if depth(line) < level:
                above.append(line)
                level = depth(line)
        first_sum = next(i for i, line in enumerate(above) if "Aggregate" in line)
        assert not any("Join" in line and "customer_sk" in line for line in above[:first_sum])
