"""Best sellers, price bands, weighted samples and feed drift (rows made up for the tests)."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailstar import jobs
from retailstar.operators.spend_sample import customer_spend, spend_weighted_sample
from retailstar.plans import best_sellers, price_bands
from retailstar.plans.drift import drift_by_month, value_counts
from retailstar.plans.star import Star

from tests.conftest import data_dir
from tests.fixtures import articles, purchases

D = dt.date


def star_of(spark, facts: list[tuple], types: dict[int, str | None]) -> Star:
    """A star with (day, article, price) facts."""
    fact = spark.createDataFrame([(int(f"{d:%Y%m%d}"), a, Decimal(p)) for d, a, p in facts], "date_sk int, article_sk long, price decimal(10,6)")
    dim = spark.createDataFrame([(a, f"{a:010}", t) for a, t in types.items()], "article_sk long, article_id_nk string, product_type_name string")
    return Star(fact, None, None, dim, None)


def skewed_sales() -> list[tuple]:
    """Few articles sell much and thousands little, and some only on single days."""
    draw = random.Random(4)
    days = [D(2019, 1, 1) + dt.timedelta(days=n) for n in range(40) if n not in (5, 6)]
    return [(draw.choice(days[:20] if a % 7 == 0 else days), a, f"{draw.randint(1, 900) / 1000:.3f}")
            for a in (int(draw.paretovariate(0.5)) % 6000 for _ in range(30_000))] + [(D(2020, 1, 1), 1, "0")]


def check_best_sellers(rows: list, sales: list[tuple], as_of: dt.date) -> None:
    true, found = Counter(), {r.article_id_nk: r for r in rows}
    for day, article, price in sales:
        if 0 <= (as_of - day).days < 28:
            true[f"{article:010}"] += Decimal(price)
    total = sum(true.values())
    assert all(found[a].window_revenue == total and abs(found[a].revenue_est - float(true[a])) <= 0.0002 * float(total) for a in found)
    assert {a for a, r in true.items() if total and r >= total / 1000} <= set(found)
    assert all(true[a] * 1250 >= total for a in found)


def test_best_sellers_keep_their_error_bound(spark):
    sales = skewed_sales()
    star = star_of(spark, sales, {a: None for _, a, _ in sales})
    summary = best_sellers.best_seller_summary(star).persist()
    assert summary.groupBy("day").count().agg(F.max("count")).first()[0] <= 5001
    found = defaultdict(list)
    for r in best_sellers.trending_articles(summary, star.dim_article).collect():
        found[r.as_of].append(r)
    assert set(found) == {day for day, _, _ in sales} - {D(2020, 1, 1)}  # nothing earned in its window
    for as_of in found:
        check_best_sellers(found[as_of], sales, as_of)
    last = D(2019, 2, 3)
    period = best_sellers.best_sellers_between(summary, last - dt.timedelta(days=27), last).collect()
    assert {(f"{r.article_sk:010}", r.revenue_est) for r in period} == {(r.article_id_nk, r.revenue_est) for r in found[last]}
    summary.unpersist()


def test_price_bands_keep_their_rank_error(spark):
    draw = random.Random(5)
    months = [D(2018, 11, 3), D(2019, 1, 31), D(2019, 10, 1), D(2019, 11, 30)]
    sales = [(draw.choice(months), draw.choice([1, 1, 1, 2, 3]), f"{draw.choice([0.5, draw.random() ** 4]):.6f}") for _ in range(40_000)]
    types = {1: "\tSocks ", 2: "SOCKS", 3: None, 4: "Hat"}
    sales.append((D(2019, 1, 1), 4, "3"))
    found = price_bands.rolling_price_bands(price_bands.price_summary(star_of(spark, sales, types))).collect()
    assert {(r.sales_month, r.product_type) for r in found} == {(m.replace(day=1), "SOCKS") for m in months} | {(D(2019, 1, 1), "HAT")}
    for r in found:
        age = [(r.sales_month.year - d.year) * 12 + r.sales_month.month - d.month for d, _, _ in sales]
        prices = [Decimal(p) for (_, a, p), n in zip(sales, age) if 0 <= n < 12 and (types[a] or "").strip().upper() == r.product_type]
        assert r.sales_count == len(prices) and r.price_low <= r.price_median <= r.price_high
        for q, price in ((0.25, r.price_low), (0.5, r.price_median), (0.75, r.price_high)):
            assert sum(p < price for p in prices) <= (q + 0.01) * len(prices)
            assert sum(p <= price for p in prices) >= (q - 0.01) * len(prices)


def test_weighted_sample_estimates_revenue(spark):
    draw = random.Random(6)
    spends = {f"c{n}": round(draw.paretovariate(1.1), 3) for n in range(400)}
    rows = [(D(2019, 1, 1), c, 1, s / 2, 1) for c, s in spends.items() for _ in range(2)]
    odd = [(D(2019, 1, 1), None, 1, 5.0, 1), (D(2019, 1, 1), "free", 1, 0.0, 1), (D(2019, 1, 1), "c1", 1, -1.0, 1), (D(2019, 1, 1), "c1", 1, 10000.0, 1), (D(2019, 1, 1), "c1", 1, None, 1)]
    customers = customer_spend(purchases(spark, rows + odd)).persist()
    total, group = sum(spends.values()), sum(s for c, s in spends.items() if c.endswith("3"))
    estimates = []
    for seed in range(12):
        found = spend_weighted_sample(customers, 0.25, seed).collect()
        assert len(found) == 100 and all(r.lines == 2 and r.estimated_revenue >= float(r.spend) for r in found)
        assert abs(sum(r.estimated_revenue for r in found) - total) <= 4 / 99 ** 0.5 * total
        estimates.append(sum(r.estimated_revenue for r in found if r.customer_id.endswith("3")))
    assert abs(sum(estimates) / len(estimates) - group) < 0.15 * group
    again = spend_weighted_sample(customers.repartition(7), 0.25, 11).collect()
    assert sorted(again) == sorted(found)
    everyone = spend_weighted_sample(customers, 1, 1).collect()
    assert len(everyone) == 400 and all(r.estimated_revenue == float(r.spend) for r in everyone)
    assert spend_weighted_sample(customers, 0.001, 1).collect() == [] == spend_weighted_sample(customers.limit(0), 0.5, 1).collect()
    customers.unpersist()


@pytest.mark.parametrize("repeats", [1, 2])
def test_drift_reports_planted_shifts_only(spark, repeats):
    draw = random.Random(7)
    lines = None
    for month, price, article in ((1, 1.0, 1), (3, 1.0, 1), (4, 1.5, 1), (5, 1.5, 2)):
        rows = [(D(2019, month, 2), "c", article, draw.random() * price, draw.choice([1, 2])) for _ in range(2000)]
        part = purchases(spark, (rows + [(D(2019, month, 2), None, None, float("nan"), None)]) * repeats, dt.datetime(2019, month, 3, 23, 59))
        lines = part if lines is None else lines.unionByName(part)
    found = {(r.received_month.month, r.column_name): r for r in drift_by_month(value_counts(lines, articles(spark)).persist()).collect()}
    assert {m for m, _ in found} == {3, 4, 5} and len(found) == 12
    assert {k for k, r in found.items() if r.drifted} == {(4, "price"), (5, "product_type_name")}
    assert found[5, "product_type_name"].distance == round(2000 / 2001, 6) and found[3, "delay_days"].distance == 0


def test_jobs_on_odd_tables(spark):
    for job in (jobs.trending_articles_job, jobs.garment_price_bands_job, jobs.spend_weighted_sample_job):
        found = job(spark, data_dir("odd"))
        assert found.count() == found.distinct().count()
