"""A corpus cleaned and encoded for training, stage by stage.

Each stage takes the session, the documents left by the stage before it (read from Parquet
files) and the folder of the source tables, works on all of those documents, and returns the
ones it keeps with their columns unchanged.  Ids may repeat or be null: stages decide by row.
``run`` writes every stage's result to the shared folder, so a failure never repeats an earlier
stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.llm.bpe import encode_documents
from retailstar.llm.decontamination import find_hits
from retailstar.llm.exact_dedup import ContentStore
from retailstar.llm.near_duplicates import near_duplicate_components
from retailstar.llm.queries import rank_file
from retailstar.llm.tables import corpus_table, small_table, stored
from retailstar.llm.toxicity import grade_toxicity, train_toxicity_model
from retailstar.session import fresh_dir

FILE_ROWS = 1 << 36  # more than any Parquet file holds


class Rows:
    """Documents with a number for each row: that of its file and its place there, so it is the
    same however often the files are read.  The number's column has a name of its own."""

    def __init__(self, docs: DataFrame):
        taken = {c.lower() for c in docs.columns}
        self.row, self.file = (next(n for i in range(len(taken) + 1) if (n := f"{name}_{i}") not in taken) for name in ("row", "file"))
        origin = docs.metadataColumn("_metadata")
        files = docs.select(origin.file_path.alias(self.file)).distinct()
        files = small_table(files.withColumn("number", F.row_number().over(Window.orderBy(self.file))), "files")
        placed = docs.select("*", origin.file_path.alias(self.file), origin.row_index.alias(self.row))
        number = files["number"] * F.lit(FILE_ROWS) + placed[self.row]
        self.docs = placed.join(files, placed[self.file] == files[self.file]).select(
            *[placed[f"`{c}`"] for c in docs.columns], number.alias(self.row))

    def texts(self) -> DataFrame:
        """Texts with their row numbers as ids, for operators that need unique ids."""
        return self.docs.select(F.col(self.row).alias("doc_id"), "text")

    def without(self, dropped: DataFrame) -> DataFrame:
        """The documents but for the rows whose numbers are the ``doc_id`` of ``dropped``."""
        gone = small_table(dropped.select(F.col("doc_id").alias(self.row)), "dropped")
        return self.docs.join(gone, self.row, "left_anti").drop(self.row)

    def one_of_each(self, groups: DataFrame, chosen: Column) -> DataFrame:
        """The documents with one row of each group.  ``groups`` has a row number as ``doc_id`` and
        its ``group``; ``chosen`` is an aggregate of a group's ``doc_id`` and ``row`` that gives the
        number to keep."""
        ids = self.docs.select(F.col(self.row).alias("row"), "doc_id")
        rows = stored(ids.join(groups.select(F.col("doc_id").alias("row"), "group"), "row"), "groups")
        kept = rows.groupBy("group").agg(chosen.alias("row"))
        return self.without(rows.join(kept, "row", "left_anti").select(F.col("row").alias("doc_id")))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, does not reject."""
    rows = Rows(docs)
    model = train_toxicity_model(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels"))
    return rows.without(grade_toxicity(rows.texts(), model).where("rejected"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    rows = Rows(docs)
    store = ContentStore(spark, fresh_dir(spark, "exact-dedup"))
    # Without a file the store compares texts within the batch, where ids are row numbers.
    store.add(rows.texts().withColumn("file", F.lit(None).cast("string")), 0)
    return rows.one_of_each(store.members().withColumnRenamed("content_key", "group"), F.max(F.struct("doc_id", "row"))["row"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each component of near duplicates: the one with the smallest id."""
    rows = Rows(docs)
    groups = near_duplicate_components(rows.texts()).withColumnRenamed("component_id", "group")
    return rows.one_of_each(groups, F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row"))["row"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    rows = Rows(docs)
    return rows.without(find_hits(rows.texts(), corpus_table(spark, folder, "benchmark")).select("doc_id").distinct())


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    return encode_documents(docs, rank_file()).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the ``documents`` table in ``folder``."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
