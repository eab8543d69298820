"""Delivered CSV purchase files parsed from their text lines (lines made up for the test)."""

import datetime as dt

from retailstar import jobs
from retailstar.plans.warehouse import Warehouse
from retailstar.sources.csv_landing import parse_lines
from retailstar.sources.files import select_files

from tests import fixtures

FILES = {
    "drops/2019-05-01/a1/transactions_20190501.csv": [
        "article_id,customer_id,price,t_dat,sales_channel_id,note",
        '0108000001,"c1",0.5,2019-05-01,1,"gift, wrapped"',
        '108000002,c2,0.25,2019-05-02,2,"said ""hi"", left"',
        "108000003,NONE,None,2019-05-03,NA,",
        "108000004,c4,0,5,2019-05-03,1,",
        "108000005,c5,0.1,2019-02-30,1,",
        "108000006,c6,0.1,31/01/2020,1,",
        "108000007,c7,0.1,2019-05-04,online,",
        '108000008,c8,0.1,2019-05-04,1,"truncated',
        "108000009,c9,0.1,2019-05-05,2,x\r",
        "",
        "\r",
        "108000009,c9,0.1,2019-05-05,2,x",
    ],
    "drops/2019-05-02/b2/sample_submission_transactions.csv": ["customer_id,prediction", "c1,0108000001"],
    "drops/2019-05-03/c3/TRANSACTIONS.CSV": ["t_dat,customer_id,article_id,price,sales_channel_id", "2019-05-03,c1,1,0.1,1"],
    "drops/2019-05-04/d4/transactions_20190504.csv": ["t_dat,customer_id,article_id,price,sales_channel_id",
                                                      "2019-05-04,c3,12345678901,1e-3,1", "2019-05-04,c3,5,.5,+2"],
}


def lines_df(spark):
    rows = [(f, i + 1, line) for f, lines in FILES.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_file_selection(spark):
    names = ["d/Transactions_train.csv", "e/sample_submission_transactions.csv", "f/transactions.CSV",
             "g/transactions_b.parquet", "g/transactions_a.parquet", "h/other.csv"]
    df = spark.createDataFrame([(n,) for n in names], "file_name string")
    got = {r.folder: r.chosen for r in select_files(df, "transactions").collect()}
    assert got == {"d": "d/Transactions_train.csv", "e": None, "f": None, "g": "g/transactions_a.parquet", "h": None}


def test_parse_by_header_with_quarantine(spark):
    good, bad = parse_lines(lines_df(spark))
    rows = {(r.file_name.split("/")[1], r.line_no): r for r in good.collect()}
    assert set(rows) == {("2019-05-01", 2), ("2019-05-01", 3), ("2019-05-01", 4), ("2019-05-01", 10),
                         ("2019-05-01", 13), ("2019-05-04", 3)}
    first = rows[("2019-05-01", 2)]
    assert (first.customer_id, first.article_id, first.price, first.sales_channel_id) == ("c1", 108000001, 0.5, 1)
    nulls = rows[("2019-05-01", 4)]
    assert nulls.customer_id == "NONE" and nulls.price is None and nulls.sales_channel_id is None
    assert rows[("2019-05-04", 3)].price == 0.5 and rows[("2019-05-04", 3)].sales_channel_id == 2
    reasons = {(r.file_name.split("/")[1], r.line_no): r.reason for r in bad.collect()}
    assert reasons == {("2019-05-01", 5): "field_count", ("2019-05-01", 6): "bad_date",
                       ("2019-05-01", 7): "bad_date", ("2019-05-01", 8): "bad_channel",
                       ("2019-05-01", 9): "malformed_quotes", ("2019-05-04", 2): "bad_price"}


def test_very_long_fields_and_lines_parse(spark):
    header = "t_dat,customer_id,article_id,price,sales_channel_id,note"
    notes = ['"' + "x" * 100_000 + '"', '"' + 'say ""hi"", ' * 10_000 + '"', "y" * 100_000]
    rows = [("drops/d/a/transactions_1.csv", i + 1, line) for i, line in
            enumerate([header, *[f"2019-05-01,c1,5,0.5,1,{n}" for n in notes], "2019-05-01,c1,5,0.5,1" + "," * 50_000])]
    good, bad = parse_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    assert sorted(r.line_no for r in good.collect()) == [2, 3, 4]
    assert [(r.line_no, r.reason) for r in bad.collect()] == [(5, "field_count")]


def test_a_short_line_is_quarantined_and_the_rest_is_loaded(spark, scratch):
    lines = ["note,t_dat,customer_id,article_id,price,sales_channel_id", "x,2019-05-01,c1,1,0.5,2", "x,2019-05-01,c1",
             "x,2019-05-02,c2,0000000002,0.25,1", "x"]
    table = spark.createDataFrame([("drops/d/a/transactions_1.csv", i + 1, line) for i, line in enumerate(lines)],
                                  "file_name string, line_no long, line string")
    wh = Warehouse(spark, f"{scratch}/warehouse")
    jobs.load_delivered_files(wh, table, fixtures.shoppers(spark), fixtures.articles(spark))
    facts = sorted((r.full_date, r.customer_id_nk, r.article_id_nk, float(r.price)) for r in jobs.stored_facts(wh).collect())
    assert facts == [(dt.date(2019, 5, 1), "c1", "0000000001", 0.5), (dt.date(2019, 5, 2), "c2", "0000000002", 0.25)]
    bad = spark.read.parquet(wh.path("unreadable_lines")).collect()
    assert sorted((r.line_no, r.reason) for r in bad) == [(3, "field_count"), (5, "field_count")]
