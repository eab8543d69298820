"""Load scenarios on the golden fixture: reruns, day replacement, type-1 updates, new
buyers, rejected batches, and a rerun after a stop."""

import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailstar.plans.load import LoadRejected, LoadStopped, load_batch
from retailstar.plans.star import Star, facts_with_natural_keys
from retailstar.plans.warehouse import Warehouse
from retailstar.sources.tables import read_purchases

from tests import fixtures
from tests.fixtures import CUSTOMERS, D


def fresh(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="loads-"))


def first_load(spark, wh):
    return load_batch(wh, fixtures.year_2019(fixtures.purchases(spark)), fixtures.shoppers(spark),
                      fixtures.articles(spark), load_id="first")


def keys(wh, table, nk, sk):
    return {r[nk]: r[sk] for r in wh.table(table).collect()}


def fact_rows(wh):
    return sorted(tuple(r) for r in facts_with_natural_keys(Star.from_warehouse(wh), with_sale_id=False).collect())


def test_same_batch_twice_changes_nothing(spark):
    wh = fresh(spark)
    first_load(spark, wh)
    before = (keys(wh, "dim_customer", "customer_id_nk", "customer_sk"), fact_rows(wh),
              sorted(tuple(r) for r in wh.table("fact_sales").collect()))
    first_load(spark, wh)
    after = (keys(wh, "dim_customer", "customer_id_nk", "customer_sk"), fact_rows(wh),
             sorted(tuple(r) for r in wh.table("fact_sales").collect()))
    assert before == after
    assert wh.table("fact_sales").count() == 12


def test_new_batch_replaces_whole_days(spark):
    wh = fresh(spark)
    first_load(spark, wh)
    second = fixtures.purchases(spark, [(D(2019, 4, 1), "c1", 1, 0.11, 2)])
    load_batch(wh, second, fixtures.shoppers(spark), fixtures.articles(spark), load_id="second")
    facts = facts_with_natural_keys(Star.from_warehouse(wh))
    assert facts.count() == 10
    assert [r.price for r in facts.where(F.col("full_date") == D(2019, 4, 1)).collect()] == [Decimal("0.110000")]


def test_type1_update_restates_history(spark):
    wh = fresh(spark)
    first_load(spark, wh)
    old = keys(wh, "dim_customer", "customer_id_nk", "customer_sk")
    changed = [(cid, 30.0 if cid == "c1" else age) for cid, age in CUSTOMERS]
    shoppers = fixtures.shoppers(spark, changed).withColumn(
        "postal_code", F.when(F.col("customer_id") == "c1", F.lit(None)).otherwise(F.col("postal_code")))
    second = fixtures.purchases(spark, [(D(2019, 11, 5), "c1", 2, 0.2, 1)])
    load_batch(wh, second, shoppers, fixtures.articles(spark), load_id="second")
    c1 = wh.table("dim_customer").where(F.col("customer_id_nk") == "c1").first()
    assert c1["customer_sk"] == old["c1"]
    assert c1["postal_code"] is None and c1["age"] == 30 and c1["generation_cohort"] == "Millennial"
    assert keys(wh, "dim_customer", "customer_id_nk", "customer_sk") == old


def test_new_buyer_gets_a_key_above_the_maximum(spark):
    wh = fresh(spark)
    first_load(spark, wh)
    old = keys(wh, "dim_customer", "customer_id_nk", "customer_sk")
    shoppers = fixtures.shoppers(spark, CUSTOMERS + [("c10", 33.0)])
    second = fixtures.purchases(spark, [(D(2019, 10, 5), "c10", 2, 0.2, 1)])
    load_batch(wh, second, shoppers, fixtures.articles(spark), load_id="second")
    new = keys(wh, "dim_customer", "customer_id_nk", "customer_sk")
    assert new["c10"] > max(old.values())
    assert {k: v for k, v in new.items() if k != "c10"} == old


def test_buyer_missing_from_customer_file_uses_stored_row(spark):
    wh = fresh(spark)
    first_load(spark, wh)
    shoppers = fixtures.shoppers(spark, [r for r in CUSTOMERS if r[0] != "c2"])
    second = fixtures.purchases(spark, [(D(2019, 10, 6), "c2", 2, 0.2, 1)])
    result = load_batch(wh, second, shoppers, fixtures.articles(spark), load_id="second")
    assert result.inserted_facts == 1
    assert wh.table("dim_customer").where(F.col("customer_id_nk") == "c2").count() == 1


def test_days_of_dropped_lines_are_not_replaced(spark):
    wh = fresh(spark)
    first_load(spark, wh)
    second = fixtures.purchases(spark, [(D(2019, 1, 15), "c99", 1, 0.5, 1), (D(2019, 10, 7), "c3", 1, 0.5, 1)])
    load_batch(wh, second, fixtures.shoppers(spark), fixtures.articles(spark), load_id="second")
    facts = facts_with_natural_keys(Star.from_warehouse(wh))
    assert facts.where(F.col("full_date") == D(2019, 1, 15)).count() == 2
    assert facts.count() == 13


@pytest.mark.parametrize("bad_line", [
    (D(2019, 5, 5), "c1", 1, None, 1),
    (D(2019, 5, 5), "c1", 1, 0.1, None),
    (D(2019, 5, 5), "c1", 1, 10000.0, 1),
])
def test_strict_load_rejects_and_writes_nothing(spark, bad_line):
    wh = fresh(spark)
    first_load(spark, wh)
    before = fact_rows(wh), wh.committed_version("dim_customer")
    batch = fixtures.purchases(spark, [bad_line, (D(2019, 5, 6), "c2", 1, 0.1, 1)])
    with pytest.raises(LoadRejected):
        load_batch(wh, batch, fixtures.shoppers(spark), fixtures.articles(spark), load_id="bad", quarantine=False)
    assert (fact_rows(wh), wh.committed_version("dim_customer")) == before


def test_validated_load_quarantines_instead(spark):
    wh = fresh(spark)
    batch = fixtures.purchases(spark, [(D(2019, 5, 5), "c1", 1, None, 1), (D(2019, 5, 5), "c1", 1, -1.0, 1),
                                       (D(2019, 5, 6), "c2", 1, 0.1, None), (D(2019, 5, 6), "c2", 1, 0.1, 1)])
    result = load_batch(wh, batch, fixtures.shoppers(spark), fixtures.articles(spark), load_id="mixed")
    assert result.quarantined == 3 and result.inserted_facts == 1
    reasons = sorted(r.reason for r in spark.read.parquet(wh.path("quarantine")).collect())
    assert reasons == ["missing_channel", "missing_price", "price_out_of_range"]


def test_buyer_twice_in_customer_file_rejects(spark):
    wh = fresh(spark)
    shoppers = fixtures.shoppers(spark, CUSTOMERS + [("c1", 24.0)])
    with pytest.raises(LoadRejected):
        load_batch(wh, fixtures.year_2019(fixtures.purchases(spark)), shoppers, fixtures.articles(spark))
    assert wh.committed_version("dim_customer") is None
    assert wh.table("fact_sales").count() == 0


def test_empty_batch_changes_nothing(spark):
    wh = fresh(spark)
    first_load(spark, wh)
    before = fact_rows(wh)
    empty = fixtures.purchases(spark).where(F.lit(False))
    load_batch(wh, empty, fixtures.shoppers(spark), fixtures.articles(spark), load_id="empty")
    assert fact_rows(wh) == before


def test_rerun_after_stop_equals_one_load(spark):
    clean = fresh(spark)
    first_load(spark, clean)
    stopped = fresh(spark)
    batch = fixtures.year_2019(fixtures.purchases(spark))
    with pytest.raises(LoadStopped):
        load_batch(stopped, batch, fixtures.shoppers(spark), fixtures.articles(spark), load_id="first",
                   stop_after="dimensions")
    assert stopped.table("fact_sales").count() == 0
    first_load(spark, stopped)
    assert fact_rows(stopped) == fact_rows(clean)
    for table, nk, sk in [("dim_customer", "customer_id_nk", "customer_sk"), ("dim_article", "article_id_nk", "article_sk")]:
        assert keys(stopped, table, nk, sk) == keys(clean, table, nk, sk)
    assert sorted(tuple(r) for r in stopped.table("fact_sales").collect()) == \
        sorted(tuple(r) for r in clean.table("fact_sales").collect())


def test_late_lines_add_to_their_day_when_days_are_rebuilt(spark):
    wh = fresh(spark)
    lines = fixtures.year_2019(fixtures.purchases(spark))
    early = lines.where(F.col("t_dat") < D(2019, 6, 1))
    late = fixtures.purchases(spark, [(D(2019, 1, 15), "c2", 2, 0.3, 1)])
    load_batch(wh, early, fixtures.shoppers(spark), fixtures.articles(spark), load_id="early",
               keep_received=True, rebuild_touched_days=True)
    load_batch(wh, late, fixtures.shoppers(spark), fixtures.articles(spark), load_id="late",
               keep_received=True, rebuild_touched_days=True)
    facts = facts_with_natural_keys(Star.from_warehouse(wh))
    assert facts.where(F.col("full_date") == D(2019, 1, 15)).count() == 3
    assert facts.select("sale_id").distinct().count() == facts.count()


@pytest.mark.parametrize("broken", ["stage_dimension", "stage_facts", "stage_side", "publish"])
def test_a_load_that_breaks_changes_no_table(spark, monkeypatch, broken):
    wh = fresh(spark)
    first_load(spark, wh)
    tables = ["dim_customer", "dim_article", "dim_date", "dim_channel", "fact_sales"]
    stored = lambda: [sorted(tuple(r) for r in wh.table(t).collect()) for t in tables] + [wh.side_table("quarantine").count()]
    before = stored()

    def fail(*args, **kwargs):
        raise OSError("disk full")

    monkeypatch.setattr(wh, broken, fail)
    batch = fixtures.purchases(spark, [(D(2019, 5, 6), "c2", 1, 0.1, 1), (D(2019, 5, 6), "c2", 1, None, 1)])
    with pytest.raises(OSError):
        load_batch(wh, batch, fixtures.shoppers(spark), fixtures.articles(spark), load_id="second")
    assert stored() == before
    monkeypatch.undo()
    load_batch(wh, batch, fixtures.shoppers(spark), fixtures.articles(spark), load_id="second")
    assert stored() != before


def test_strict_load_of_clean_lines_stores_them(spark):
    wh = fresh(spark)
    batch = fixtures.purchases(spark, [(D(2019, 5, 5), "c1", 1, 0.2, 1), (D(2019, 5, 6), "c2", 1, 0.1, 2)])
    result = load_batch(wh, batch, fixtures.shoppers(spark), fixtures.articles(spark), quarantine=False)
    assert result.status == "ok" and wh.table("fact_sales").count() == 2


def test_csv_and_parquet_deliveries_give_the_same_facts(spark, tmp_path):
    lines = fixtures.purchases(spark, [(D(2019, 5, 5), "c1", 1, 0.2, 1), (D(2019, 5, 5), "c1", 1, 0.2, 1),
                                       (D(2019, 5, 6), "c2", 1, 0.123456, 2)])
    csv, parquet = tmp_path / "csv", tmp_path / "parquet"
    lines.repartition(3).write.option("header", True).csv(str(csv / "transactions_train.csv"))
    lines.coalesce(1).write.parquet(str(parquet / "purchases.parquet"))
    found = []
    for folder in (csv, parquet):
        wh = fresh(spark)
        load_batch(wh, read_purchases(spark, str(folder)), fixtures.shoppers(spark), fixtures.articles(spark))
        found.append(sorted(tuple(r) for r in wh.table("fact_sales").collect()))
    assert found[0] == found[1] and len(found[0]) == 3
