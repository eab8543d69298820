"""Near-duplicate documents by a grouped prefix join on five-word shingles.

Two documents link when their shingle sets have a Jaccard similarity of at least 0.8.

1. Shingles are ordered by hash.  A set's prefix is its first n - ceil(0.8 n) + 1 shingles;
   linked sets share part of it.  Documents with the same prefix and set size form one group,
   so copies are searched once.
2. The order is random with respect to the texts, so a linked pair shares close to 80 % of a
   prefix.  ``least_shared`` is a bound seven standard deviations lower (and 1 for short
   texts).  Groups that share fewer prefix shingles than that with all others together are
   done.  The rest are searched by their rarest shared shingles only, which are enough to
   meet every partner: common passages and hot keys come last in that order.
3. Groups that meet form clusters.  Members of a cluster are expanded and verified on whole
   sets, walking from each text to those not reached yet, so that a cluster yields as many
   links as it has texts and never all its pairs.
4. Short texts may meet over common passages alone, and the clusters they form grow faster than
   the corpus.  Clusters larger than a block are therefore searched again by the rarest shingles
   of whole sets, which loses no link.  What is still larger is verified in pairs of blocks, which
   bounds a task by its number of shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.llm.graph import components
from retailstar.llm.shingles import shingle_set
from retailstar.llm.tables import likely_among, map_texts, stored
from retailstar.operators.joins import small_side

PERCENT = 80
# Shingles that a task holds of one cluster, or of each of two blocks of a larger one.
BLOCK = 2_000_000


def prefix_size(n: int) -> int:
    return n - -(-PERCENT * n // 100) + 1


def least_shared(prefix: int) -> int:
    """Prefix shingles that a set shares at least with any set linked to it."""
    smaller = prefix * PERCENT / 100  # the partner may have a shorter prefix
    return max(1, int(smaller * PERCENT / 100 - 2.8 * smaller ** 0.5))


def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            found = shingle_set(text)
            prefix = found[:prefix_size(len(found))] if len(found) else found
            rows.append((doc_id, len(found), hashlib.md5(found.tobytes()).digest(),
                         hashlib.md5(prefix.tobytes() + len(found).to_bytes(8, "little")).digest(),
                         least_shared(len(prefix)), prefix))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "group_key", "needed", "prefix"])


def linked(overlap: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    return 100 * overlap >= PERCENT * (size + sizes - overlap)


class Index:
    """Inverted index over some of the sets, to get one set's overlaps with all of them."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray):
        self.members = members
        owners = np.repeat(np.arange(len(members), dtype=np.int32), [len(sets[m]) for m in members])
        values = np.concatenate([sets[m] for m in members])
        order = np.argsort(values, kind="stable")
        self.owners, values = owners[order], values[order]
        self.starts = np.flatnonzero(np.diff(values, prepend=values[0] - 1))
        self.values, self.counts = values[self.starts], np.diff(self.starts, append=len(values))

    def overlaps(self, one: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.values, one), len(self.values) - 1)
        at = at[self.values[at] == one]
        counts = self.counts[at]
        places = np.repeat(self.starts[at] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        return np.bincount(self.owners[places], minlength=len(self.members))


def spanning_links(ids: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever is connected among the sets, at most one per set.  Sets
    already reached leave the index whenever they make up half of it."""
    sizes = np.array([len(s) for s in sets])
    waiting = np.ones(len(sets), bool)
    index = Index(sets, np.arange(len(sets)))
    links = []
    for first in range(len(sets)):
        queue = [first] if waiting[first] else []
        waiting[first] = False
        while queue:
            one = queue.pop()
            near = linked(index.overlaps(sets[one]), sizes[one], sizes[index.members]) & waiting[index.members]
            for other in index.members[near]:
                links.append((ids[one], ids[other]))
                queue.append(int(other))
            waiting[index.members[near]] = False
            left = waiting[index.members]
            if not left.any():
                break
            if 2 * left.sum() < len(left):
                index = Index(sets, index.members[left])
        if not waiting.any():
            break
    return links


def verify(part: pd.DataFrame) -> pd.DataFrame:
    sets = [np.frombuffer(s, np.int64) for s in part["shingles"]]
    return pd.DataFrame(spanning_links(part["doc_id"].tolist(), sets), columns=["a", "b"]).astype("int64")


def shared_postings(postings: DataFrame) -> DataFrame:
    """``postings`` of tokens in more than one group, with their number as ``found_in``.  Counts
    are summed before the shuffle, and the join may split a token that very many groups hold."""
    counts = postings.groupBy("token").agg(F.count("*").alias("found_in")).where("found_in > 1")
    return postings.join(counts, "token")


def candidate_clusters(groups: DataFrame) -> DataFrame:
    """(``node``, ``root``) of the groups (``lead``, ``needed``, ``prefix``) that may hold linked texts."""
    postings = groups.select("lead", "needed", F.explode("prefix").alias("token"))
    shared = shared_postings(postings)
    of_group = Window.partitionBy("lead")
    rarest = (shared.withColumn("place", F.row_number().over(of_group.orderBy("found_in", "token")))
              .withColumn("shared", F.count("*").over(of_group))
              .where("place <= shared - needed + 1").select("token", "lead"))
    rarest = stored(rarest, "near-tokens")
    hubs = rarest.groupBy("token").agg(F.min("lead").alias("a"), F.count("*").alias("n")).where("n > 1")
    return components(rarest.join(hubs, "token").select("a", F.col("lead").alias("b")))


def with_sizes(members: DataFrame) -> DataFrame:
    """``members`` (``doc_id``, ``weight``, ``cluster``) of clusters with several texts, with the
    ``size`` of the cluster in shingles."""
    sizes = members.groupBy("cluster").agg(F.count("*").alias("texts"), F.sum("weight").alias("size")).where("texts > 1")
    return members.join(sizes.drop("texts"), "cluster")


def split_clusters(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` of large clusters in smaller ones that keep all links.  Linked sets share
    ``PERCENT`` of either, so each meets the other by one of its rarest shingles."""
    def wholes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(t) for t in batch["text"]]
            yield pd.DataFrame({"lead": batch["doc_id"], "needed": [len(s) - prefix_size(len(s)) + 1 for s in found], "prefix": found})

    texts = likely_among(docs.select("doc_id", "text"), members, "doc_id").join(members.select("doc_id"), "doc_id")
    groups = stored(map_texts(texts, wholes, "lead long, needed int, prefix array<long>"), "near-wholes")
    roots = candidate_clusters(groups).select(F.col("node").alias("doc_id"), F.col("root").alias("cluster"))
    return with_sizes(members.select("doc_id", "weight").join(roots, "doc_id"))


def near_duplicate_links(docs: DataFrame, features: DataFrame) -> DataFrame:
    """(``a``, ``b``) links between the first documents of different shingle sets, enough of
    them to connect all that is connected."""
    leads = features.where("n_shingles > 0").groupBy("group_key").agg(F.min("doc_id").alias("lead"))
    clusters = candidate_clusters(leads.join(features.select(F.col("doc_id").alias("lead"), "needed", "prefix"), "lead"))
    texts = (features.where("n_shingles > 0").groupBy("set_key", "group_key").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("weight"))
             .join(leads, "group_key").join(clusters.withColumnRenamed("node", "lead"), "lead", "left")
             .select("doc_id", "weight", F.coalesce("root", "lead").alias("cluster")))
    members = stored(with_sizes(texts), "near-members")
    large = F.col("size") > BLOCK
    if not members.where(large).isEmpty():
        members = stored(members.where(~large).unionByName(split_clusters(docs, members.where(large))), "near-members")
    tasks = max(1, (members.agg(F.sum("weight")).first()[0] or 0) // (BLOCK // 2))
    blocks = F.ceil(F.col("size") / BLOCK)
    mine = F.pmod(F.xxhash64("doc_id"), blocks)
    parts = members.select("doc_id", F.explode(F.when(
        F.col("size") <= BLOCK, F.array(F.struct(F.pmod(F.xxhash64("cluster"), F.lit(tasks)).alias("task"), F.lit(-1).cast("long").alias("x"), F.lit(-1).cast("long").alias("y"))))
        .otherwise(F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda other: F.struct(
            F.col("cluster").alias("task"), F.least(other, mine).alias("x"), F.greatest(other, mine).alias("y"))))).alias("part"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["part"]].assign(doc_id=batch["doc_id"], shingles=[shingle_set(t).tobytes() for t in batch["text"]])

    schema = T.StructType([T.StructField("part", parts.schema["part"].dataType)]).add("doc_id", "long").add("shingles", "binary")
    # The members grow with the corpus, so they are joined by shuffle, and only texts that may be members take part.
    texts = likely_among(docs.select("doc_id", "text"), members, "doc_id").join(parts, "doc_id").select("part", "doc_id", "text")
    return map_texts(texts, sets, schema).groupBy("part").applyInPandas(verify, "a long, b long")


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id reachable over links,
    the document's own included) of every document.  A null text counts as empty; a text
    without words has no shingles and links with nothing.  Ids must be unique."""
    schema = "doc_id long, n_shingles long, set_key binary, group_key binary, needed int, prefix array<long>"
    features = stored(map_texts(docs.select("doc_id", "text"), describe, schema), "near-features")
    roots = components(near_duplicate_links(docs, features))
    firsts = features.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node")).join(roots, "node", "left")
    return (features.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("set_key"))
            .join(firsts, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "node", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with only the first document of each component of near duplicates."""
    found = near_duplicate_components(docs)
    dropped = small_side(found.where("component_id <> doc_id").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
