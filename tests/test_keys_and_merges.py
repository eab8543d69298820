"""Surrogate keys and dimension merges."""

import pytest
from pyspark.sql import functions as F

from retailstar.operators.dimensions import DuplicateKeyError
from retailstar.operators.keys import assign_keys, number_new_keys
from retailstar.operators.merge import insert_if_absent, type1_upsert


def test_new_keys_are_dense_distinct_and_partition_independent(spark):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(500)] + [("k1",)], "nk string")
    a = {r.nk: r.sk for r in number_new_keys(keys.repartition(1), "nk", "sk", start_after=100).collect()}
    b = {r.nk: r.sk for r in number_new_keys(keys.repartition(9), "nk", "sk", start_after=100).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(101, 601))


def test_existing_keys_are_kept_and_new_ones_go_above(spark):
    existing = spark.createDataFrame([("a", 5), ("b", 9)], "nk string, sk long")
    incoming = spark.createDataFrame([("b",), ("c",), ("d",), ("c",), (None,)], "nk string")
    out = {r.nk: (r.sk, r.is_new) for r in assign_keys(existing, incoming, "nk", "sk").collect()}
    assert out["a"] == (5, False) and out["b"] == (9, False)
    assert {out["c"][0], out["d"][0]} == {10, 11} and out["c"][1] and out["d"][1]
    assert None not in out


def test_insert_if_absent_never_changes_stored_rows(spark):
    stored = spark.createDataFrame([(1, "X"), (2, "X")], "k int, v string")
    incoming = spark.createDataFrame([(2, "new"), (3, "new"), (3, "new")], "k int, v string")
    out = sorted(tuple(r) for r in insert_if_absent(stored, incoming, "k").collect())
    assert out == [(1, "X"), (2, "X"), (3, "new")]


def test_type1_upsert_takes_incoming_values_nulls_included(spark):
    stored = spark.createDataFrame([(1, "a", "red", "x"), (2, "b", "blue", "y")], "sk long, nk string, c1 string, c2 string")
    incoming = spark.createDataFrame([("b", None, "z"), ("c", "green", "w"), ("c", "green", "w")], "nk string, c1 string, c2 string")
    out = {r.nk: tuple(r) for r in type1_upsert(stored, incoming, "nk", "sk", ["c1", "c2"]).collect()}
    assert out["a"] == (1, "a", "red", "x")
    assert out["b"] == (2, "b", None, "z")
    assert out["c"][0] == 3 and out["c"][2:] == ("green", "w")


def test_type1_upsert_rejects_conflicting_incoming_rows(spark):
    incoming = spark.createDataFrame([("b", "x"), ("b", "y")], "nk string, c1 string")
    with pytest.raises(DuplicateKeyError):
        type1_upsert(None, incoming, "nk", "sk", ["c1"]).collect()


def test_type1_upsert_without_check_lets_the_audit_see_repeats(spark):
    incoming = spark.createDataFrame([("b", "x"), ("b", "x")], "nk string, c1 string")
    out = type1_upsert(None, incoming, "nk", "sk", ["c1"], check=False)
    assert out.groupBy("nk").count().where(F.col("count") > 1).count() == 1
