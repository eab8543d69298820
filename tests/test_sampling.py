"""Seeded sample of whole customers, checked against a brute-force selection."""

import datetime as dt
import hashlib
import math

import pytest
from pyspark.sql import functions as F

from retailstar.operators.extract import customer_sample, sampled_customer_lines, year_filter


def lines_for(spark, n_customers, lines_per_customer=lambda i: 1 + i % 4):
    rows = []
    for i in range(n_customers):
        for j in range(lines_per_customer(i)):
            rows.append((dt.date(2019, 1 + j % 12, 1 + i % 28), f"cust{i:04d}", 100 + j, 0.01, 1))
    rows.append((dt.date(2019, 3, 3), None, 5, 0.01, 1))
    return spark.createDataFrame(rows, "t_dat date, customer_id string, article_id long, price double, sales_channel_id int")


def brute_force(ids, fraction, seed):
    ordered = sorted(ids, key=lambda c: (hashlib.md5(f"{seed}:{c}".encode()).hexdigest(), c))
    return set(ordered[:math.floor(len(ids) * fraction)])


@pytest.mark.parametrize("n, kept", [(19, 0), (20, 1), (119, 5), (400, 20)])
def test_sample_size(spark, n, kept):
    out = sampled_customer_lines(lines_for(spark, n), 0.05, 42)
    assert out.count() == kept


def test_sample_matches_brute_force_and_keeps_whole_customers(spark):
    df = lines_for(spark, 300)
    got = {r.customer_id: r.lines for r in sampled_customer_lines(df, 0.1, 7).collect()}
    expected = brute_force([f"cust{i:04d}" for i in range(300)], 0.1, 7)
    assert set(got) == expected
    per_customer = {r.customer_id: r["count"] for r in df.groupBy("customer_id").count().collect()}
    assert all(got[c] == per_customer[c] for c in got)


def test_sample_independent_of_partitioning_and_order(spark):
    df = lines_for(spark, 250)
    a = {tuple(r) for r in customer_sample(df.repartition(1), 0.05, 42).collect()}
    b = {tuple(r) for r in customer_sample(df.orderBy(F.rand(3)).repartition(7), 0.05, 42).collect()}
    assert a == b and a


def test_seed_changes_members(spark):
    df = lines_for(spark, 250)
    a = {r.customer_id for r in sampled_customer_lines(df, 0.05, 42).collect()}
    b = {r.customer_id for r in sampled_customer_lines(df, 0.05, 43).collect()}
    assert len(a) == len(b) == 12 and a != b


def test_full_fraction_keeps_every_line(spark):
    df = lines_for(spark, 30)
    assert customer_sample(df, 1.0, 42).count() == df.count()


def test_year_filter_is_a_pushed_range(spark, tmp_path):
    path = str(tmp_path / "p.parquet")
    lines_for(spark, 10).write.parquet(path)
    df = year_filter(spark.read.parquet(path), 2019)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(t_dat,2019-01-01)" in plan and "LessThan(t_dat,2020-01-01)" in plan
