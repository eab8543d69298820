"""Continuous ingestion of delivered CSV purchase files.

A file's lines may arrive in one micro-batch or several.  Progress is kept by line: a line
that was stored or quarantined before is skipped when it is delivered again.  Each file's
header is kept, so later parts of the file are read by it, and a folder keeps the file that
was chosen in it first.  Lines that arrive before their file's header are quarantined as
``missing_header``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar import storage
from retailstar.operators.joins import small_side
from retailstar.sources.csv_landing import choose_files, parse_lines


def _earlier(df: DataFrame, table: str, batch_id: int) -> DataFrame | None:
    """What micro-batches before ``batch_id`` wrote to ``table``."""
    spark = df.sparkSession
    names = [n for n in storage.list_names(spark, table) if n.startswith("batch=") and int(n[6:]) < batch_id]
    return spark.read.parquet(*[f"{table}/{n}" for n in names]) if names else None


def run_ingest(stream: DataFrame, output: str, checkpoint: str, keyword: str = "transactions",
               available_now: bool = True):
    def per_batch(df: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id:08d}"
        lines = df.select("file_name", "line_no", "line")
        headers = _earlier(df, f"{output}/headers", batch_id)
        cached: list[DataFrame] = []
        if headers is not None:
            files = lines.select("file_name").distinct()
            cached.append(files)
            here = small_side(files)
            for table in ("purchases", "quarantine"):
                done = _earlier(df, f"{output}/{table}", batch_id).join(here, "file_name", "left_semi")
                lines = lines.join(done.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
            known = headers.join(here, "file_name", "left_semi")
            lines = lines.join(known.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti").unionByName(known)
        good, bad = parse_lines(lines, keyword, cached=cached, earlier=headers)
        good.write.mode("overwrite").parquet(f"{output}/purchases/{tag}")
        bad.write.mode("overwrite").parquet(f"{output}/quarantine/{tag}")
        new = lines.where("line_no = 1").join(choose_files(lines, keyword, headers), "file_name", "left_semi")
        if headers is not None:
            new = new.join(headers.select("file_name"), "file_name", "left_anti")
        new.write.mode("overwrite").parquet(f"{output}/headers/{tag}")
        for small in cached:
            small.unpersist()

    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
