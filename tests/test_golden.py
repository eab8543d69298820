"""The golden fixture: load 2019 with every customer, then check each report by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailstar.plans import dashboard, reports
from retailstar.plans.load import load_batch
from retailstar.plans.star import Star, facts_with_natural_keys
from retailstar.plans.warehouse import Warehouse

from tests import fixtures
from tests.fixtures import D


def dec(x):
    return None if x is None else Decimal(x)


@pytest.fixture(scope="module")
def golden(spark):
    import tempfile
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="golden-"))
    result = load_batch(wh, fixtures.year_2019(fixtures.purchases(spark)), fixtures.shoppers(spark),
                        fixtures.articles(spark), load_id="y2019")
    return wh, result


def test_load_counts(golden):
    wh, result = golden
    assert result.batch_rows == 13
    assert result.inserted_facts == 12
    assert result.stored_facts == 12
    assert result.status == "warn"
    assert wh.table("dim_customer").count() == 7
    assert wh.table("dim_article").count() == 5
    assert wh.table("dim_channel").count() == 2
    assert wh.table("dim_date").count() == 8


def test_median_fill_and_half_even_age(golden):
    wh, _ = golden
    c7 = wh.table("dim_customer").where(F.col("customer_id_nk") == "c7").first()
    assert c7["age"] == 40 and c7["generation_cohort"] == "Gen X"


def test_identical_lines_stay_separate_facts(golden):
    wh, _ = golden
    facts = facts_with_natural_keys(Star.from_warehouse(wh))
    assert facts.where((F.col("customer_id_nk") == "c1") & (F.col("full_date") == D(2019, 1, 15))).count() == 2
    assert facts.select("sale_id").distinct().count() == 12


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_growth(golden):
    star = Star.from_warehouse(golden[0])
    assert rows(reports.monthly_growth(star)) == [
        (D(2019, 12, 1), "Boomer", 1, dec("0.02"), None, None),
        (D(2019, 12, 1), "Gen X", 1, dec("0.050831"), dec("0.06"), dec("-15.28")),
        (D(2019, 9, 1), "Gen X", 2, dec("0.06"), None, None),
        (D(2019, 4, 1), "Gen Z", 1, dec("0.30"), dec("0.15"), dec("100.00")),
        (D(2019, 2, 1), "Gen Z", 1, dec("0.15"), dec("0.20"), dec("-25.00")),
        (D(2019, 1, 1), "Gen Z", 1, dec("0.20"), None, None),
        (D(2019, 7, 1), "Millennial", 1, dec("0.04"), dec("0.00"), None),
        (D(2019, 6, 1), "Millennial", 1, dec("0.00"), None, None),
    ]


def test_product_performance(golden):
    star = Star.from_warehouse(golden[0])
    assert rows(reports.product_performance(star, min_count=1)) == [
        ("LOWER BODY", "Trousers", dec("0.06"), dec("0.24"), 4),
        ("UPPER BODY", "T-Shirt", dec("0.07"), dec("0.21"), 3),
        ("FULL BODY", "Dress", dec("0.1004155"), dec("0.200831"), 2),
    ]


def test_catalogue_cleanup(golden):
    out = reports.catalogue_cleanup(golden[0].table("dim_article"))
    assert [(r.article_id_nk, r.main_tone, r.clean_department) for r in out.collect()] == [
        ("0000000001", "DARK", "DenimTrousers"),
        ("0000000002", "OFF", "Tops  Tees"),
        ("0000000003", None, "Nio 28"),
        ("0000000005", "BLACK", None),
    ]


def test_top_products_ties_share_rank(golden):
    star = Star.from_warehouse(golden[0])
    assert rows(reports.top_products_by_cohort(star)) == [
        ("Boomer", "SWEATER", dec("0.02"), 1),
        ("Gen X", "T-SHIRT", dec("0.06"), 1),
        ("Gen X", "DRESS", dec("0.050831"), 2),
        ("Gen Z", "TROUSERS", dec("0.20"), 1),
        ("Gen Z", "DRESS", dec("0.15"), 2),
        ("Gen Z", "T-SHIRT", dec("0.15"), 2),
        ("Gen Z", "SWEATER", dec("0.10"), 3),
        ("Millennial", "TROUSERS", dec("0.04"), 1),
    ]


def test_ytd_revenue(golden):
    star = Star.from_warehouse(golden[0])
    assert rows(reports.ytd_revenue_by_channel(star)) == [
        (2019, 12, "Boomer", 1, dec("0.02"), dec("0.02")),
        (2019, 12, "Gen X", 2, dec("0.050831"), dec("0.110831")),
        (2019, 9, "Gen X", 2, dec("0.06"), dec("0.06")),
        (2019, 7, "Millennial", 1, dec("0.04"), dec("0.04")),
        (2019, 6, "Millennial", 1, dec("0.00"), dec("0.00")),
        (2019, 4, "Gen Z", 1, dec("0.15"), dec("0.15")),
        (2019, 4, "Gen Z", 2, dec("0.15"), dec("0.50")),
        (2019, 2, "Gen Z", 2, dec("0.15"), dec("0.35")),
        (2019, 1, "Gen Z", 2, dec("0.20"), dec("0.20")),
    ]


def test_kpis_and_tones(golden):
    star = Star.from_warehouse(golden[0])
    kpi = dashboard.kpi_summary(star).first()
    assert kpi["total_revenue"] == dec("0.820831") and kpi["active_customers"] == 7
    assert kpi["avg_ticket"].quantize(Decimal("0.000001")) == dec("0.068403")
    tones = {r.main_tone: (r.revenue, r.sales_count) for r in dashboard.tone_breakdown(star).collect()}
    assert tones == {"DARK": (dec("0.24"), 4), "OFF": (dec("0.21"), 3), None: (dec("0.200831"), 2),
                     "BLACK": (dec("0.05"), 1)}


def test_slice_restarts_growth(golden):
    star = Star.from_warehouse(golden[0])
    out = rows(dashboard.sliced_monthly_growth(star, D(2019, 2, 1), D(2019, 12, 31), ("Gen Z",)))
    assert out == [
        (D(2019, 4, 1), "Gen Z", 1, dec("0.30"), dec("0.15"), dec("100.00")),
        (D(2019, 2, 1), "Gen Z", 1, dec("0.15"), None, None),
    ]


def test_monthly_channel_activity(golden):
    found = rows(reports.monthly_channel_activity(Star.from_warehouse(golden[0])))
    assert found == [(D(2019, 1, 1), 2, 1, 2, dec("0.2")), (D(2019, 2, 1), 2, 1, 1, dec("0.15")),
                     (D(2019, 4, 1), 1, 1, 1, dec("0.15")), (D(2019, 4, 1), 2, 1, 2, dec("0.15")),
                     (D(2019, 6, 1), 1, 1, 1, dec("0")), (D(2019, 7, 1), 1, 1, 1, dec("0.04")), (D(2019, 9, 1), 2, 2, 2, dec("0.06")),
                     (D(2019, 12, 1), 1, 1, 1, dec("0.02")), (D(2019, 12, 1), 2, 1, 1, dec("0.050831"))]


def test_quarters_have_no_growth_from_nothing(golden):
    found = reports.quarterly_revenue_by_cohort(Star.from_warehouse(golden[0]))
    assert rows(found.where("generation_cohort in ('Gen Z', 'Millennial')").drop("year")) == [
        (1, "Gen Z", dec("0.35"), 1, None, None), (2, "Gen Z", dec("0.3"), 1, dec("0.35"), dec("-14.29")),
        (2, "Millennial", dec("0"), 1, None, None), (3, "Millennial", dec("0.04"), 1, dec("0"), None)]


def test_top_products_by_volume_keep_ties_and_unnamed_types(golden):
    found = reports.top_products_by_volume(Star.from_warehouse(golden[0])).where("generation_cohort = 'Gen Z'").drop("generation_cohort")
    assert rows(found) == [("TROUSERS", 2, dec("0.2"), 1), ("DRESS", 1, dec("0.15"), 2), ("SWEATER", 1, dec("0.1"), 2),
                           ("T-SHIRT", 1, dec("0.15"), 2), (None, 1, dec("0.05"), 2)]


def test_product_type_growth_skips_months_without_sales(golden):
    found = reports.product_type_monthly_growth(Star.from_warehouse(golden[0]))
    found = {(r.product_type, r.sales_month.month): (r.revenue, r.sales_count, r.previous_revenue, r.growth_pct) for r in found.collect()}
    assert found["TROUSERS", 1] == (dec("0.2"), 2, None, None) and found["TROUSERS", 6] == (dec("0"), 1, dec("0.2"), dec("-100"))
    assert found["TROUSERS", 7] == (dec("0.04"), 1, dec("0"), None)
    assert found["T-SHIRT", 9] == (dec("0.06"), 2, dec("0.15"), dec("-60")) and found[None, 4] == (dec("0.05"), 1, None, None)


def test_retention_counts_months_after_a_purchase(golden):
    found = reports.monthly_retention_rate(Star.from_warehouse(golden[0])).where("generation_cohort in ('Gen Z', 'Millennial')")
    assert {(r.generation_cohort, r.sales_month.month): (r.previous_active, r.retained) for r in found.collect()} == {
        ("Gen Z", 2): (1, 1), ("Gen Z", 3): (1, 0), ("Gen Z", 5): (1, 0), ("Millennial", 7): (1, 0), ("Millennial", 8): (1, 0)}
