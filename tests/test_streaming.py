"""Streaming jobs over several landed files, including a restart between files."""

import os
import tempfile

from pyspark.sql import functions as F
from retailstar.plans.star import Star, facts_with_natural_keys
from retailstar.streaming import landing
from retailstar.streaming.sources import landing_line_stream
from retailstar.sources.csv_landing import parse_lines

from tests import fixtures
from tests.fixtures import D
from tests.test_csv_landing import lines_df

# Landed files in arrival order; the third carries a late line for an already loaded day.
BATCHES = [
    [r for r in fixtures.SALES if r[0] is not None and r[0] < D(2019, 5, 1)],
    [r for r in fixtures.SALES if r[0] is not None and r[0] >= D(2019, 5, 1)],
    [(D(2019, 1, 15), "c2", 2, 0.3, 1), (D(2019, 1, 15), None, 2, 0.3, 1)],
]


def land(spark, folder, index):
    raw = fixtures.purchases(spark, BATCHES[index])
    raw.coalesce(1).write.parquet(os.path.join(folder, f"part-{index}"))


def final_facts(wh):
    return sorted(tuple(r) for r in facts_with_natural_keys(Star.from_warehouse(wh), with_sale_id=False).collect())


def test_landing_ingest_reads_each_file_once(spark):
    landing_dir = tempfile.mkdtemp(prefix="lines-")
    lines = lines_df(spark)
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    for i, name in enumerate(files):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(os.path.join(landing_dir, f"f{i}"))
    out, checkpoint = tempfile.mkdtemp(prefix="ingest-"), tempfile.mkdtemp(prefix="ckpt-")
    landing.run_ingest(landing_line_stream(spark, landing_dir + "/*", max_files_per_trigger=2), out, checkpoint)
    landing.run_ingest(landing_line_stream(spark, landing_dir + "/*", max_files_per_trigger=2), out, checkpoint)
    got = sorted((r.file_name, r.line_no) for r in spark.read.parquet(out + "/purchases").collect())
    good, _ = parse_lines(lines)
    assert got == sorted((r.file_name, r.line_no) for r in good.collect())


def test_landing_ingest_reads_a_file_split_over_batches(spark):
    landing_dir = tempfile.mkdtemp(prefix="lines-")
    lines = lines_df(spark)
    out, checkpoint = tempfile.mkdtemp(prefix="ingest-"), tempfile.mkdtemp(prefix="ckpt-")
    for i, part in enumerate([F.col("line_no") <= 4, (F.col("line_no") >= 3) & (F.col("line_no") < 8), F.col("line_no") >= 8]):
        lines.where(part).coalesce(1).write.parquet(os.path.join(landing_dir, f"part{i}"))
        landing.run_ingest(landing_line_stream(spark, landing_dir + "/*"), out, checkpoint)
    for got, expected in zip(("purchases", "quarantine"), parse_lines(lines)):
        stored = spark.read.parquet(f"{out}/{got}").select(expected.columns)
        assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))
