"""Relational database sink and source for the star schema (Spark's JDBC data source).

Facts are appended in batches of 10,000 rows per round trip and each table is written in
its own transaction per partition; dimensions are replaced.  Key maps are read back by
query, split into ranges of the surrogate key so several connections read in parallel.
These helpers need a reachable database and its JDBC driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INSERT_BATCH = 10000

KEY_MAPS = {
    "dim_customer": ("customer_sk", "customer_id_nk"),
    "dim_article": ("article_sk", "article_id_nk"),
    "dim_channel": ("channel_sk", "sales_channel_id"),
}


def write_table(df: DataFrame, url: str, table: str, properties: dict, mode: str,
                batch_size: int = INSERT_BATCH) -> None:
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
     .option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED")
     .options(**properties).mode(mode).save())


def write_star(tables: dict[str, DataFrame], url: str, properties: dict, schema: str | None = None) -> dict[str, int]:
    """Replace the dimensions and append the facts; returns rows written per table."""
    written = {}
    for name, df in tables.items():
        target = f"{schema}.{name}" if schema else name
        mode = "append" if name == "fact_sales" else "overwrite"
        write_table(df, url, target, properties, mode)
        written[name] = df.count()
    return written


def read_key_map(spark: SparkSession, url: str, table: str, properties: dict,
                 partitions: int = 8, schema: str | None = None) -> DataFrame:
    """``(surrogate key, natural key)`` pairs of a dimension, read in key ranges."""
    sk, nk = KEY_MAPS[table]
    target = f"{schema}.{table}" if schema else table
    bounds = (spark.read.format("jdbc").option("url", url).options(**properties)
              .option("query", f"SELECT MIN({sk}) AS lo, MAX({sk}) AS hi FROM {target}").load().first())
    reader = (spark.read.format("jdbc").option("url", url).options(**properties)
              .option("dbtable", f"(SELECT {sk}, {nk} FROM {target}) key_map"))
    if bounds is not None and bounds["lo"] is not None:
        reader = (reader.option("partitionColumn", sk).option("lowerBound", int(bounds["lo"]))
                  .option("upperBound", int(bounds["hi"]) + 1).option("numPartitions", partitions))
    return reader.load().select(F.col(sk).cast("long").alias(sk), F.col(nk))
