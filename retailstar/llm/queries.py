"""The corpus operators applied to whole tables: each function takes the session and the
folder of the tables (``documents``, ``pages``, ``benchmark``, ``labels``)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.bpe import token_digests
from retailstar.llm.decontamination import contamination
from retailstar.llm.exact_dedup import deduplicate_stream
from retailstar.llm.language_id import identify_languages, train_language_model
from retailstar.llm.language_model import score_documents
from retailstar.llm.near_duplicates import near_duplicate_components
from retailstar.llm.phrases import collocations
from retailstar.llm.repeated_passages import repeated_passages
from retailstar.llm.secrets import find_secrets
from retailstar.llm.sharding import balanced_shards
from retailstar.llm.tables import corpus_table, in_fold
from retailstar.llm.toxicity import grade_toxicity, train_toxicity_model
from retailstar.llm.url_rules import judge_urls
from retailstar.session import fresh_dir, table_path

# Allow and block rules for crawled pages: host, path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def rank_file(folder: str | None = None) -> str:
    """The rank file of the 50k byte-level vocabulary, by default in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(corpus_table(spark, folder, "pages"), rules)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return token_digests(corpus_table(spark, folder, "documents"), rank_file())


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of how many items."""
    found = contamination(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 16 shards of near equal bytes, equal texts together."""
    return balanced_shards(corpus_table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays: the one with the largest id."""
    store = deduplicate_stream(spark, table_path(folder, "documents"), fresh_dir(spark, "exact-dedup"))
    return store.decisions().select("doc_id", "keep_id", "group_size", "kept",
                                    F.lower(F.hex("content_key")).alias("text_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of those with a label."""
    docs = corpus_table(spark, folder, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = train_language_model(docs.where(~held_out))
    found = identify_languages(docs, model)
    return found.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity grade and expected severity of every document, learned from the labels."""
    docs = corpus_table(spark, folder, "documents")
    return grade_toxicity(docs, train_toxicity_model(docs, corpus_table(spark, folder, "labels")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The component of near-duplicate texts that each document belongs to."""
    return near_duplicate_components(corpus_table(spark, folder, "documents"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a recurrent model and under word counts,
    both learned from four fifths of the documents."""
    held_out = in_fold("doc_id", 5, 1)
    found = score_documents(corpus_table(spark, folder, "documents"), held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of each document that also occur elsewhere in the corpus."""
    return repeated_passages(corpus_table(spark, folder, "documents"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations(corpus_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each known form every document holds, and where all its secrets are."""
    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "novel")
    found = find_secrets(corpus_table(spark, folder, "documents"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
