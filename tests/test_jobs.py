"""Jobs without a SQL statement, checked by their laws on the small tables."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from retailstar import jobs
from retailstar.plans import dashboard, reports

from tests.conftest import data_dir


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.001")


def rows(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def one_year_facts(spark, src):
    wh, _ = jobs.year_warehouse(spark, src)
    return rows(jobs.stored_facts(wh), drop=["sale_id"])


def test_incremental_load_keeps_only_second_batch_on_shared_days(spark, src):
    out = jobs.incremental_star_load_job(spark, src)
    assert out.count() <= len(one_year_facts(spark, src))
    assert out.select("sale_id").distinct().count() == out.count()


def test_history_keeps_each_customers_rows_together(spark, src):
    """Neighbours share the customer's long id, which files then store once."""
    found = jobs.full_history_load_job(spark, src).select(F.spark_partition_id().alias("part"), "customer_id_nk").collect()
    assert len(list(groupby(found))) == len(set(found)) < len(found)


def test_surrogate_keys_laws(spark, src):
    out = jobs.surrogate_key_assign_job(spark, src)
    wh, _ = jobs.year_warehouse(spark, src)
    existing = {r.customer_id_nk: r.customer_sk for r in wh.table("dim_customer").collect()}
    got = {r.customer_id_nk: (r.customer_sk, r.is_new) for r in out.collect()}
    assert out.select("customer_sk").distinct().count() == out.count()
    assert all(got[k] == (v, False) for k, v in existing.items())
    assert all(sk > max(existing.values()) for sk, new in got.values() if new)


def test_star_loads_with_sample(spark, src):
    strict = jobs.star_schema_load_job(spark, src)
    validated = jobs.validated_star_load_job(spark, src)
    sampled = {r.customer_id for r in jobs.customer_sample_job(spark, src).collect()}
    assert {r.customer_id_nk for r in validated.collect()} <= sampled
    assert strict.count() in (0, validated.count())


def test_approximate_reports_stay_within_bounds(spark, src):
    star = jobs.standard_star(spark, src)
    exact = {(r.sales_month, r.generation_cohort): r.active_customers for r in reports.monthly_growth(star).collect()}
    for r in jobs.approx_monthly_active_customers_job(spark, src).collect():
        truth = exact[(r.sales_month, r.generation_cohort)]
        assert abs(r.active_customers_est - truth) <= (0.05 * truth if truth >= 1000 else 50)
    ranked = jobs.approx_product_type_ranking_job(spark, src)
    totals = {(r.generation_cohort, r.product_type): float(r.revenue) for r in reports.top_products_by_cohort(star, k=100).collect()}
    for r in ranked.collect():
        assert abs(r.revenue_est - totals[(r.generation_cohort, r.product_type)]) <= 0.01 * totals[(r.generation_cohort, r.product_type)]
    filled = jobs.approx_median_age_fill_job(spark, src)
    exact_dim = {r.customer_id_nk: r for r in jobs.dim_customer_build_job(spark, src).collect()}
    for r in filled.collect():
        if exact_dim[r.customer_id_nk].age is not None and r.fill_value is not None and r.age != round(r.fill_value):
            assert r.age == exact_dim[r.customer_id_nk].age


def test_refresh_jobs_report_rows_written(spark, src):
    star = jobs.standard_star(spark, src)
    published = {r.report: r.rows_written for r in jobs.report_refresh_job(spark, src).collect()}
    assert published["monthly_growth"] == reports.monthly_growth(star).count()
    assert published["catalogue_cleanup"] == reports.catalogue_cleanup(star.dim_article).count()
    board = {r.dataset: r.rows_written for r in jobs.dashboard_refresh_job(spark, src).collect()}
    assert board["kpi_summary"] == 1
    assert board["kpis_by_month_and_cohort"] == dashboard.kpis_by_month_and_cohort(star).count()


def test_customer_updates_keep_keys(spark, src):
    wh, _ = jobs.year_warehouse(spark, src)
    before = {r.customer_id_nk: r.customer_sk for r in wh.table("dim_customer").collect()}
    after = jobs.customer_updates_upsert_job(spark, src)
    got = {r.customer_id_nk: r.customer_sk for r in after.collect()}
    assert all(got[k] == v for k, v in before.items())
    assert after.select("customer_sk").distinct().count() == after.count()
    assert after.where(F.col("generation_cohort").isNull()).count() == 0


def test_clean_star_has_no_structural_violations(spark, src):
    health = jobs.warehouse_health_job(spark, src)
    assert health.count() > 20
    assert health.where(F.col("violations") > 0).count() == 0
