"""Streaming readers for landing folders of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from retailstar import schemas, storage


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files under ``path`` (a folder, or one file) as a stream; files are
    taken oldest first, ``max_files_per_trigger`` at a time.  A late file counts as new
    however old its modification time is."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_file(spark, path):
        # A single file: watch its folder, restricted to that file name.
        folder, name = storage.parent_and_name(spark, path)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def purchase_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase lines as they land."""
    return parquet_stream(spark, path, schemas.PURCHASES, max_files_per_trigger)


def landing_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return parquet_stream(spark, path, schemas.LANDING_LINES, max_files_per_trigger)
