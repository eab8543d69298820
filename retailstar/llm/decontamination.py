"""Find and remove training documents that hold passages of a benchmark.

Benchmark items are cut into windows of ten consecutive words (an item with fewer words is
one window).  The windows, grouped so that each is held once, form the hash table of a join
with the windows of the documents, compared word for word.  Everything is built-in SQL
functions; only documents with hits are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.url_rules import ascii_lower
from retailstar.operators.joins import small_side

WINDOW = 10
BLOCK = 256
NOT_IN_WORDS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"  # before lower-casing


def spaced_words(text: Column) -> Column:
    """The lower-cased words of a text, each followed by one space."""
    spaced = F.regexp_replace(ascii_lower(F.coalesce(text, F.lit(""))), f"[{NOT_IN_WORDS}]+", " ")
    return F.concat(F.trim(spaced), F.lit(" "))


def count_words(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def windows(words: Column, length: int) -> Column:
    """Every run of ``length`` words, by its first word's position."""
    return F.regexp_extract_all(words, F.lit(rf"(?<![^ ])(?=((?:[^ ]++ ){{{length}}}))"), F.lit(1))


def blocks(words: Column) -> Column:
    """Blocks of ``BLOCK`` words, each with the words that its last windows reach into."""
    return F.regexp_extract_all(words, F.lit(
        rf"(?=((?:[^ ]++ ){{1,{BLOCK + WINDOW - 1}}}))(?:[^ ]++ ){{1,{BLOCK}}}"), F.lit(1))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(``length``, ``window``, ``items``): each distinct window with the items that hold it.
    Items without words have none."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), spaced_words(F.col("text")).alias("words"))
    items = items.withColumn("length", F.least(F.regexp_count("words", F.lit("[^ ]++")), F.lit(WINDOW)))
    cut = F.coalesce(*[F.when(F.col("length") == n, windows(F.col("words"), n)) for n in range(1, WINDOW + 1)])
    return (items.where("length > 0").select("item_id", "length", F.explode(cut).alias("window"))
            .groupBy("length", "window").agg(F.collect_set("item_id").alias("items")))


def find_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(``doc_id``, ``start``, ``length``, ``items``): each place in a document, in words
    from 0, where a benchmark window occurs."""
    known = small_side(benchmark_windows(benchmark))
    lengths = sorted(r[0] for r in known.select("length").distinct().collect())  # at most WINDOW values
    cut = F.array(*[F.struct(F.lit(n).alias("length"), windows(F.col("block"), n).alias("windows")) for n in lengths])
    if not lengths:
        cut = F.array().cast("array<struct<length:int,windows:array<string>>>")
    return (docs.select("doc_id", F.posexplode(blocks(spaced_words(F.col("text")))).alias("number", "block"))
            .select("doc_id", "number", F.inline(cut))
            .select("doc_id", "number", "length", F.posexplode("windows").alias("offset", "window"))
            .join(known, ["length", "window"])
            .select("doc_id", (F.col("number").cast("long") * BLOCK + F.col("offset")).alias("start"), "length", "items"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` (words inside any benchmark window),
    ``items`` (sorted ids, as text, of the items found) and ``contaminated``.  A null text
    has no words; a null id matches no other row and shows no hits."""
    end = F.col("start") + F.col("length")
    earlier = (Window.partitionBy("doc_id").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1))
    fresh = end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0)))
    found = (find_hits(docs, benchmark).withColumn("fresh", F.greatest(fresh, F.lit(0)))
             .groupBy("doc_id").agg(F.sum("fresh").alias("n_hit"),
                                    F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return (docs.select("doc_id", count_words(F.col("text")).alias("n_words")).join(found, "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window."""
    found = small_side(find_hits(docs, benchmark).select("doc_id").distinct())
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)
