"""Nightly replay (sequential and in one plan) and weekly customer deliveries."""

import datetime as dt
import tempfile

import pytest
from retailstar.plans.replay import replay_deliveries, replayed_facts
from retailstar.plans.star import Star, facts_with_natural_keys
from retailstar.plans.warehouse import Warehouse
from retailstar import schemas

from tests import fixtures
from tests.fixtures import D

# Sales with their arrival day; 2019-01-15 is delivered twice, the second time with one line.
DELIVERED = [
    ((D(2019, 1, 15), "c1", 1, 0.10, 2), dt.datetime(2019, 1, 16, 2)),
    ((D(2019, 1, 15), "c1", 1, 0.10, 2), dt.datetime(2019, 1, 16, 3)),
    ((D(2019, 2, 28), "c1", 2, 0.15, 2), dt.datetime(2019, 3, 1, 2)),
    ((D(2019, 1, 15), "c2", 2, 0.40, 1), dt.datetime(2019, 3, 1, 4)),
    ((D(2019, 4, 1), "c9", 3, 0.15, 1), dt.datetime(2019, 4, 2, 1)),
    ((D(2019, 4, 1), "c3", 3, 0.15, 1), dt.datetime(2019, 4, 3, 1)),
]


def delivered_lines(spark):
    rows = [(*sale, at) for sale, at in DELIVERED]
    schema = fixtures.purchases(spark, []).schema
    return spark.createDataFrame(rows, schema)


def test_sequential_replay_equals_the_one_plan_result(spark):
    lines = delivered_lines(spark)
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="replay-"))
    first = replay_deliveries(wh, lines, fixtures.shoppers(spark), fixtures.articles(spark), max_deliveries=2)
    rest = replay_deliveries(wh, lines, fixtures.shoppers(spark), fixtures.articles(spark))
    assert first == ["20190116", "20190301"] and rest == ["20190402", "20190403"]
    sequential = sorted(tuple(r) for r in facts_with_natural_keys(Star.from_warehouse(wh), with_sale_id=False).collect())
    at_once = sorted(tuple(r) for r in replayed_facts(lines, fixtures.shoppers(spark), fixtures.articles(spark)).collect())
    assert sequential == at_once
    assert [r[1] for r in at_once if r[0] == D(2019, 1, 15)] == ["c2"]


def updates(spark, rows):
    return spark.createDataFrame(rows, schemas.SHOPPER_UPDATES)


def start_dim(spark):
    return spark.createDataFrame([(1, "c1", 24, "Gen Z", "ACTIVE", "NONE", "p1"), (2, "c2", 30, "Millennial", None, None, "p2")],
                                 schemas.DIM_CUSTOMER)
