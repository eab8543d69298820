"""Reading corpus tables and keeping intermediate ones in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.session import fresh_dir, table_path

# Bytes of text that a Python worker gets at a time.
BATCH_BYTES = 4 << 20
# Largest table, in rows and in bytes of JSON, that is sent to every task.
SENT_ROWS = 1_000_000
SENT_BYTES = 64 << 20
# Bits of the filter that ``likely_among`` sends to every task, 64 to a row.
FILTER_BITS = 1 << 23


class Remembered(dict):
    """Results by key, at most ``most`` of them.  Python workers live on from task to task, so
    each keeps the results of one such dict at a time: the one that it filled last."""

    most = 500_000
    filled: Remembered | None = None

    def remember(self, key, value) -> None:
        if Remembered.filled is not self:
            if Remembered.filled is not None:
                Remembered.filled.clear()
            Remembered.filled = self
        elif len(self) >= self.most:
            self.clear()
        self[key] = value


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back.  Later jobs read the files, so
    nothing is computed twice and a lost executor costs no more than a new read."""
    spark = df.sparkSession
    folder = fresh_dir(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def small_table(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` stored, and marked for broadcast if it is small enough.  Nothing stays in the cache."""
    table = stored(df, purpose)
    rows, size = table.agg(F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    return F.broadcast(table) if rows <= SENT_ROWS and (size or 0) <= SENT_BYTES else table


def likely_among(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` occurs in ``keys``, and a few others.  Each key sets one bit by its
    hash, so what is sent to every task has a bounded size, however many keys there are."""
    bit = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS))
    word, place = F.shiftright(bit, 6), F.pmod(bit, F.lit(64)).cast("int")
    one = F.call_function("shiftleft", F.lit(1).cast("long"), place)
    bits = keys.groupBy(word.alias("_word")).agg(F.bit_or(one).alias("_bits"))
    return (rows.withColumn("_word", word).join(F.broadcast(bits), "_word")
            .where(F.getbit("_bits", place) == 1).select(rows.columns))


def map_texts(docs: DataFrame, work: Callable, schema: T.StructType | str) -> DataFrame:
    """``docs.mapInPandas`` in batches of about ``BATCH_BYTES``, so that a worker's memory does
    not depend on how long the texts are.  The bound is a setting of the session and stays."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs.mapInPandas(work, schema)


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(f"`{name}`"), F.lit(""))


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True for rows whose key, written as text, has crc32 remainder ``fold``."""
    return F.crc32(F.col(f"`{key}`").cast("string")) % folds == fold
