"""Declared-schema readers for the raw tables.

Parquet is read with its declared ``StructType`` (no inference), so a changed file
fails loudly instead of silently re-typing a column.  CSV files are read as text,
bound to columns by header name, null tokens are nulled, then cast (see
``read_csv_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar import schemas, storage
from retailstar.session import table_path
from retailstar.sources.files import pick_file

# Text that pandas-style readers treat as a missing value.  'NONE' in capitals is data.
NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a", "<NA>", "#N/A"]

# Word that the name of each table's delivered file holds.
KEYWORDS = {"purchases": "transactions", "shoppers": "customers", "articles": "articles",
            "shopper_updates": "updates", "landing_lines": "landing",
            "receipts": "receipts", "receipt_lines": "receipt_lines"}


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet or CSV table with a declared schema, chosen by the path's suffix."""
    if path.lower().endswith(".csv"):
        return read_csv_table(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType,
                   null_tokens: list[str] | None = None) -> DataFrame:
    """CSV with a header: every field read as text and bound by header name (column
    order in the file does not matter, extra columns are ignored), null tokens nulled,
    then each column cast to its declared type."""
    tokens = NULL_TOKENS if null_tokens is None else null_tokens
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", False).option("inferSchema", False).csv(path))
    cols = []
    for field in schema.fields:
        if field.name in raw.columns:
            text = F.col(f"`{field.name}`")
            value = F.when(text.isin(tokens) | text.isNull(), F.lit(None)).otherwise(text)
            cols.append(value.cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def read_purchases(spark: SparkSession, source: str) -> DataFrame:
    """The purchase log, one row per article sold."""
    return read_table(spark, table_file(spark, source, "purchases"), schemas.PURCHASES)


def read_shoppers(spark: SparkSession, source: str) -> DataFrame:
    """The customer file, one row per customer."""
    return read_table(spark, table_file(spark, source, "shoppers"), schemas.SHOPPERS)


def read_articles(spark: SparkSession, source: str) -> DataFrame:
    """The article catalogue, one row per article."""
    return read_table(spark, table_file(spark, source, "articles"), schemas.ARTICLES)


def read_shopper_updates(spark: SparkSession, source: str) -> DataFrame:
    """Weekly customer-attribute deliveries."""
    return read_table(spark, table_file(spark, source, "shopper_updates"), schemas.SHOPPER_UPDATES)


def read_receipts(spark: SparkSession, source: str) -> DataFrame:
    """Receipts of the tills and the web shop, one row per receipt."""
    return read_table(spark, table_file(spark, source, "receipts"), schemas.RECEIPTS)


def read_receipt_lines(spark: SparkSession, source: str) -> DataFrame:
    """Lines of the receipts; a receipt delivered again repeats its lines."""
    return read_table(spark, table_file(spark, source, "receipt_lines"), schemas.RECEIPT_LINES)


def read_landing_lines(spark: SparkSession, source: str) -> DataFrame:
    """Text lines of delivered CSV files, one row per (file_name, line_no)."""
    return read_table(spark, table_file(spark, source, "landing_lines"), schemas.LANDING_LINES)


def table_file(spark: SparkSession, source: str, name: str) -> str:
    """The file of one table: ``source`` itself if it is a file, else ``<name>.parquet`` in the
    folder ``source``, else the folder's data file for the table's keyword."""
    if source.lower().endswith((".parquet", ".csv")):
        return source
    path = table_path(source, name)
    return path if storage.exists(spark, path) else pick_file(spark, source, KEYWORDS[name])
