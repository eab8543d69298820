"""Jobs whose output carries open key values, checked against a brute-force computation
in pandas over the raw tables (key columns compared by their laws instead)."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from retailstar import jobs

from tests.conftest import data_dir


@pytest.fixture(scope="module")
def raw():
    folder = data_dir("sf0.001")
    return {name: pd.read_parquet(f"{folder}/{name}.parquet") for name in ("purchases", "shoppers", "articles")}


def resolvable_2019(raw):
    p = raw["purchases"]
    year = p[(p.t_dat >= dt.date(2019, 1, 1)) & (p.t_dat < dt.date(2020, 1, 1))]
    valid = year[year.customer_id.notna() & year.price.notna() & (year.price >= 0) & (year.price < 10000)
                 & year.sales_channel_id.notna()]
    return valid[valid.customer_id.isin(set(raw["shoppers"].customer_id))
                 & valid.article_id.isin(set(raw["articles"].article_id))]


def key(row):
    article = str(int(row.article_id))
    price = Decimal(repr(float(row.price))).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    return (row.t_dat, row.customer_id, article.zfill(10) if len(article) < 10 else article,
            int(row.sales_channel_id), price)


def test_incremental_load_matches_brute_force(spark, raw):
    lines = resolvable_2019(raw)
    cut = pd.Timestamp(2019, 7, 1)
    first, second = lines[lines.received_at < cut], lines[lines.received_at >= cut]
    replaced = set(second.t_dat)
    expected = sorted([key(r) for r in first[~first.t_dat.isin(replaced)].itertuples()]
                      + [key(r) for r in second.itertuples()])
    out = jobs.incremental_star_load_job(spark, data_dir("sf0.001"))
    got = sorted(tuple(r)[1:] for r in out.collect())
    assert got == expected
    assert out.select("sale_id").distinct().count() == out.count()


def test_fact_build_matches_brute_force(spark, raw):
    expected = sorted(key(r) for r in resolvable_2019(raw).itertuples())
    out = jobs.fact_sales_build_job(spark, data_dir("sf0.001"))
    got = sorted((dt.date(r.date_sk // 10000, r.date_sk // 100 % 100, r.date_sk % 100), r.customer_id_nk,
                  r.article_id_nk, r.sales_channel_id, r.price) for r in out.collect())
    assert got == expected
    assert out.select("sale_id").distinct().count() == out.count()


def test_channel_dimension_matches_brute_force(spark, raw):
    p = raw["purchases"]
    year = p[(p.t_dat >= dt.date(2019, 1, 1)) & (p.t_dat < dt.date(2020, 1, 1))]
    valid = year[year.customer_id.notna() & year.price.notna() & (year.price >= 0) & (year.price < 10000)
                 & year.sales_channel_id.notna()]
    out = jobs.dim_channel_build_job(spark, data_dir("sf0.001")).collect()
    assert sorted(r.sales_channel_id for r in out) == sorted(int(c) for c in valid.sales_channel_id.unique())
    assert len({r.channel_sk for r in out}) == len(out)


def cohort_of(age):
    if age is None or pd.isna(age):
        return "Boomer"
    return "Gen Z" if age < 25 else "Millennial" if age <= 40 else "Gen X" if age <= 59 else "Boomer"


def half_even(age):
    return None if age is None or pd.isna(age) else int(Decimal(repr(float(age))).quantize(Decimal("1"), rounding="ROUND_HALF_EVEN"))


def test_customer_updates_match_brute_force(spark, raw):
    folder = data_dir("sf0.001")
    shoppers = raw["shoppers"]
    p = raw["purchases"]
    year = p[(p.t_dat >= dt.date(2019, 1, 1)) & (p.t_dat < dt.date(2020, 1, 1))]
    valid = year[year.customer_id.notna() & year.price.notna() & (year.price >= 0) & (year.price < 10000)
                 & year.sales_channel_id.notna()]
    buyers = shoppers[shoppers.customer_id.isin(set(valid.customer_id))].copy()
    fill = buyers.age.median()
    expected = {}
    for r in buyers.itertuples():
        age = fill if pd.isna(r.age) else r.age
        expected[r.customer_id] = (half_even(age), cohort_of(age), r.club_member_status, r.fashion_news_frequency, r.postal_code)
    updates = pd.read_parquet(f"{folder}/shopper_updates.parquet").drop_duplicates()
    medians = updates.groupby("delivered_on").age.median()
    for r in updates.sort_values("delivered_on").itertuples():
        age = medians[r.delivered_on] if pd.isna(r.age) else r.age
        expected[r.customer_id] = (half_even(age), cohort_of(age), r.club_member_status, r.fashion_news_frequency, r.postal_code)
    out = jobs.customer_updates_upsert_job(spark, folder)
    got = {r.customer_id_nk: (r.age, r.generation_cohort, r.club_member_status, r.fashion_news_frequency, r.postal_code)
           for r in out.collect()}
    def clean(t):
        return tuple(None if (v is None or (isinstance(v, float) and pd.isna(v))) else v for v in t)
    assert {k: clean(v) for k, v in got.items()} == {k: clean(v) for k, v in expected.items()}
