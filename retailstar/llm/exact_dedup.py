"""Exact deduplication of a stream of documents with keyed state on disk.

Every micro-batch adds to two Parquet tables in a state folder, neither of which expires:

* ``seen``: one row per content key: its digest, and where its first text lies (document
  id and source file);
* ``members``: one row per document: its id and content key.

A digest that occurs more than once, in the batch or in ``seen``, is a hit.  The texts of
hits are compared byte for byte; the earlier one is read again from the file that ``seen``
names.  Texts that share a digest but differ get a content key of their own (the digest
followed by the text), so a collision never merges two documents.

A batch that is tried again after a failure overwrites its own folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar import storage
from retailstar.llm.tables import text_or_empty
from retailstar.operators.joins import small_side
from retailstar.streaming.sources import parquet_stream

SEEN = "digest binary, first_id long, file string"
MEMBERS = "doc_id long, content_key binary"


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


class ContentStore:
    """The keyed state of one deduplicated corpus, kept in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, digest: Callable[[Column], Column] = sha256):
        self.spark = spark
        self.folder = folder
        self.digest = digest

    def _read(self, table: str, schema: str, before: int | None = None) -> DataFrame:
        names = storage.list_names(self.spark, f"{self.folder}/{table}")
        if before is not None:
            names = [n for n in names if int(n.partition("=")[2]) < before]
        if not names:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.folder}/{table}/{n}" for n in names])

    def members(self) -> DataFrame:
        return self._read("members", MEMBERS)

    def add(self, batch: DataFrame, number: int) -> None:
        """Add documents (``doc_id``, ``text``, ``file``) as micro-batch ``number``.
        A null text counts as empty; repeated ids are separate rows."""
        docs = batch.select("doc_id", text_or_empty().alias("text"), "file")
        keyed = docs.withColumn("digest", self.digest(F.col("text")))
        seen = self._read("seen", SEEN, before=number)
        narrow = f"{self.folder}/digests/batch={number}"
        keyed.select("doc_id", "file", "digest").write.mode("overwrite").parquet(narrow)
        digests = self.spark.read.schema("doc_id long, file string, digest binary").parquet(narrow)

        here = digests.groupBy("digest").agg(F.count("*").alias("rows"), F.min_by(F.struct("doc_id", "file"), "doc_id").alias("first"))
        known = here.join(seen, "digest", "left")
        hits = known.where((F.col("rows") > 1) | F.col("first_id").isNotNull())
        clashes = self._clashes(keyed, hits)

        members = digests.select("doc_id", F.col("digest").alias("content_key"))
        if not clashes.isEmpty():
            members = (keyed.join(clashes, ["digest", "text"], "left")
                       .select("doc_id", F.when(F.col("clash"), F.concat("digest", F.encode("text", "UTF-8")))
                               .otherwise(F.col("digest")).alias("content_key")))
        (known.where("first_id is null").select("digest", F.col("first.doc_id").alias("first_id"), "first.file")
         .write.mode("overwrite").parquet(f"{self.folder}/seen/batch={number}"))
        members.write.mode("overwrite").parquet(f"{self.folder}/members/batch={number}")

    def _clashes(self, keyed: DataFrame, hits: DataFrame) -> DataFrame:
        """(digest, text, clash) of batch texts that differ from the first text with their
        digest.  Copies collapse while they are hashed, before anything is shuffled."""
        wanted = small_side(hits.select("digest", F.coalesce("first_id", "first.doc_id").alias("first_id"),
                                        F.coalesce(hits["file"], "first.file").alias("first_file")))
        texts = keyed.join(wanted.select("digest"), "digest", "left_semi").select("digest", "text").distinct()
        files = [r[0] for r in wanted.where("first_file is not null").select("first_file").distinct().collect()]
        if files:
            held = self.spark.read.parquet(*files).select(F.col("doc_id").alias("first_id"), text_or_empty().alias("first_text"))
        else:
            held = keyed.select(F.col("doc_id").alias("first_id"), F.col("text").alias("first_text"))
        firsts = (held.join(wanted, "first_id")
                  .where(self.digest(F.col("first_text")) == F.col("digest"))
                  .groupBy("digest").agg(F.min("first_text").alias("first_text")))
        return (texts.join(firsts, "digest").where("text <> first_text")
                .select("digest", "text", F.lit(True).alias("clash")))

    def decisions(self) -> DataFrame:
        """One row per document added so far: ``doc_id``, ``keep_id`` (the largest id with
        the same text), ``group_size`` and ``kept``.  Of rows that share the largest id,
        each counts as kept."""
        members = self.members()
        groups = members.groupBy("content_key").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        return (members.join(groups, "content_key")
                .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        "content_key"))


def deduplicate_stream(spark: SparkSession, path: str, folder: str, files_per_batch: int = 100_000) -> ContentStore:
    """Read the Parquet documents under ``path`` as a stream into the state in ``folder``
    until all files present are taken.  Called again, it takes only new files."""
    store = ContentStore(spark, f"{folder}/state")
    schema = spark.read.parquet(path).schema
    stream = parquet_stream(spark, path, schema, files_per_batch).select(
        "doc_id", "text", F.col("_metadata.file_path").alias("file"))
    query = (stream.writeStream.foreachBatch(store.add).trigger(availableNow=True)
             .option("checkpointLocation", f"{folder}/progress").start())
    query.awaitTermination()
    return store
