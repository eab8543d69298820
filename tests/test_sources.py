"""Declared-schema readers and keyword file choice in a folder (files made up for the test)."""

import os

import pytest

from retailstar import schemas
from retailstar.sources.files import pick_file
from retailstar.sources.tables import read_table


def test_pick_file_skips_submissions_and_other_extensions(spark, tmp_path):
    for name in ["sample_submission_transactions.csv", "transactions.CSV", "Transactions_train.csv", "notes.txt"]:
        (tmp_path / name).write_text("x\n")
    assert os.path.basename(pick_file(spark, str(tmp_path), "transactions")) == "Transactions_train.csv"
    with pytest.raises(FileNotFoundError):
        pick_file(spark, str(tmp_path), "customers")


def test_csv_binds_by_header_and_nulls_tokens(spark, tmp_path):
    path = tmp_path / "transactions.csv"
    path.write_text('price,t_dat,customer_id,article_id,sales_channel_id,note\n'
                    '0.5,2019-01-02,"c1",0108000001,2,"a, ""b"""\n'
                    'None,2019-01-03,NONE,108000002,NA,\n')
    rows = read_table(spark, str(path), schemas.PURCHASES).collect()
    assert [tuple(r)[:5] for r in rows] == [
        (rows[0].t_dat, "c1", 108000001, 0.5, 2),
        (rows[1].t_dat, "NONE", 108000002, None, None),
    ]
    assert str(rows[0].t_dat) == "2019-01-02"
