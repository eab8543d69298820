"""The trie of all conversation prefixes, and what sharing them saves.

A node is a sequence of first turns; the conversations that begin with it are its members, and
the one with the smallest id owns it.  Conversations are cut as in a van Emde Boas layout: at
half depth, then both halves at their half, and so on.

* Down: at each cut the upper half gets a name, a 128-bit hash of its turns, which the lower half
  hangs from.  The names that a turn hangs from at all cuts above it make up its parent's name.
* Up: at each cut the totals of the lower half are grafted onto every turn of the upper half.

The halves don't depend on one another, so all levels are cut in the same job: each turn takes
part in one cut a level, and the work grows with the logarithm of the depth, not with the depth.
A conversation owns the nodes from some depth on, so totals are first summed along these
branches, and then each branch adds its total to the nodes above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.tables import stored, text_or_empty

PIECE = 4096  # range of turn numbers that one task puts in order
NODE = ["a", "b"]  # the two halves of a node's name; both are 0 for the root


@dataclass(frozen=True)
class Trie:
    """``nodes``: one row per node with its name (``a``, ``b``).  ``ends``: the name of the node at
    which each conversation ends, and its ``conv_id``."""

    nodes: DataFrame
    ends: DataFrame


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (from 1), ``role`` and ``text`` of every turn, ordered by ``turn`` (null
    first), then role and text.  Repeated rows are turns of their own; missing roles and texts
    are empty; turns without a conversation are left out."""
    piece = F.coalesce(F.expr(f"turn div {PIECE}"), F.lit(-1 << 62)).alias("piece")
    rows = turns.where("conv_id is not null").select("conv_id", "turn", text_or_empty("role").alias("role"), text_or_empty().alias("text"), piece)
    within = Window.partitionBy("conv_id", "piece").orderBy(F.asc_nulls_first("turn"), "role", "text")
    sizes = rows.groupBy("conv_id", "piece").count()
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("conv_id", "piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    return (rows.withColumn("place", F.row_number().over(within)).join(sizes, ["conv_id", "piece"])
            .select("conv_id", (F.col("earlier") + F.col("place")).alias("depth"), "role", "text"))


def cuts(place: Column, levels: int, lower: bool, length: Column | None = None) -> Column:
    """One row for each cut that has ``place`` in its lower (or upper) half.  With ``length`` only
    cuts whose lower half begins before it count."""
    found = []
    for level in range(levels):
        part = F.shiftright(place, level + 1)
        fits = F.shiftright(place, level).bitwiseAND(F.lit(1)) == int(lower)
        if length is not None:
            fits &= F.shiftleft(part, level + 1) + (1 << level) < length
        found.append(F.when(fits, part * 64 + level))
    return F.explode(F.array_compact(F.array(*found))).alias("cut")


def named_turns(turns: DataFrame) -> tuple[DataFrame, int]:
    """Every turn with the names of its node and of its parent (``parent_a``, ``parent_b``), and the
    greatest depth."""
    code = [F.xxhash64(F.lit(seed), "depth", "role", "text").alias(name) for seed, name in enumerate(NODE)]
    rows = stored(turns.select("conv_id", (F.col("depth") - 1).alias("place"), *code, F.length("text").cast("long").alias("points")), "turns")
    lengths = rows.groupBy("conv_id").agg(F.count("*").alias("length"))
    rows = rows.join(lengths, "conv_id")
    deepest = lengths.agg(F.max("length")).first()[0] or 0
    levels = max(1, (deepest - 1).bit_length())
    halves = [F.bit_xor(c).alias(c) for c in NODE]
    names = rows.select("conv_id", *NODE, cuts(F.col("place"), levels, False, F.col("length"))).groupBy("conv_id", "cut").agg(*halves)
    above = (rows.select("conv_id", "place", cuts(F.col("place"), levels, True)).join(names, ["conv_id", "cut"])
             .groupBy("conv_id", "place").agg(*[h.alias(f"parent_{c}") for h, c in zip(halves, NODE)]))
    parents = [F.coalesce(f"parent_{c}", F.lit(0)) for c in NODE]
    named = rows.join(above, ["conv_id", "place"], "left").select(
        "conv_id", (F.col("place") + 1).alias("depth"), "length", "points",
        *[p.bitwiseXOR(F.col(c)).alias(c) for p, c in zip(parents, NODE)], *[p.alias(f"parent_{c}") for p, c in zip(parents, NODE)])
    return stored(named, "named-turns"), deepest


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of ``turns`` (``conv_id``, ``depth``, ``role``, ``text``; depths without gaps from 1).
    ``conversations`` lists all ``conv_id``, also those without turns; by default those with turns.

    Each node has ``conv_id`` (its owner), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` and ``saved_tokens``: summed over its subtree, the code points of each node's last
    turn times the members but one.  Without conversations there is no node."""
    named, deepest = named_turns(turns)
    ids = (named if conversations is None else conversations).select("conv_id").where("conv_id is not null").distinct()
    root = [F.lit(0).cast("long").alias(c) for c in NODE]
    nodes = named.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
                                     F.min("points").alias("points"), *[F.min(f"parent_{c}").alias(f"parent_{c}") for c in NODE])
    top = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = nodes.unionByName(top.select(*root, "*", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("points")),
                              allowMissingColumns=True)
    nodes = stored(nodes, "trie-nodes")
    children = nodes.groupBy("parent_a", "parent_b").agg(F.count("*").alias("n_children")).toDF(*NODE, "n_children")
    owners = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(nodes.join(children, NODE, "left").join(owners, ["parent_a", "parent_b"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "points", *NODE), "trie-nodes")

    # Totals along each branch, the nodes that one conversation owns.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("points")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaves"))
    sums = [F.sum(c).alias(c) for c in ("saved", "leaves")]
    levels = max(1, deepest.bit_length())
    grafts = own.select("*", cuts(F.col("depth"), levels, True)).groupBy("conv_id", "cut").agg(*sums)
    below = own.select("conv_id", "depth", cuts(F.col("depth"), levels, False)).join(grafts, ["conv_id", "cut"]).select("conv_id", "depth", "saved", "leaves")
    branches = stored(own.unionByName(below).groupBy("conv_id", "depth").agg(*sums), "trie-branches")

    # A branch hangs from the node above its first one, and counts for all nodes from there up.
    whole = branches.groupBy("conv_id").agg(F.min(F.struct("depth", "saved", "leaves")).alias("first")).select(
        "conv_id", F.col("first.depth").alias("first"), "first.saved", "first.leaves")
    hanging = (named.join(whole, "conv_id").where("depth < first").select(*NODE, "saved", "leaves")
               .unionByName(whole.where("first > 0").select(*root, "saved", "leaves")).groupBy(*NODE).agg(*[F.sum(c).alias(f"more_{c}") for c in ("saved", "leaves")]))
    nodes = nodes.join(branches, ["conv_id", "depth"]).join(hanging, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"), *NODE)
    last = named.where("depth = length").select("conv_id", *NODE)
    return Trie(nodes, last.unionByName(ids.join(last, "conv_id", "left_anti").select("conv_id", *root)))


def digest_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's ``conv_id``, comma-joined; rows come in order of node and id.  Only the
    state of one digest is held, however many conversations end at a node."""
    node, digest = None, None
    for batch in batches:
        done = []
        for key, part in batch.groupby(NODE, sort=False)["conv_id"]:
            text = ",".join(map(str, part))
            if key == node:
                digest.update(f",{text}".encode())
            else:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(text.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def with_end_digests(trie: Trie) -> DataFrame:
    """The nodes without their names, with ``ends_sha256``: the digest of the ids, in order and
    comma-joined, of the conversations that end there (of an empty text where none does)."""
    ends = trie.ends.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInPandas(digest_ends, "a long, b long, ends_sha256 string")
    return trie.nodes.join(ends, NODE, "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))).drop(*NODE)
