"""Score documents with a recurrent language model learned from the same corpus.

Word counts and the network's weights both come from every training text.  The network's
vocabulary is the most frequent words, and its fit starts from their counts.  Tasks fit the
same weights on different texts, and the weights are averaged at the end of each round.  Words
outside the vocabulary share one class of the network, each with its part of the class's
count, so the probabilities of all words, unseen ones together counted as one, add up to 1.

Counts of the most frequent words are sent to every task; those of the rest are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.llm.gated_model import OTHER, VOCABULARY, GatedModel
from retailstar.llm.shingles import hash_word, word_hashes
from retailstar.llm.tables import map_texts, stored

FREQUENT_WORDS = 250_000
ROUNDS = 6
TASK_TOKENS = 500_000  # a task fits at least so many in a round
END = np.array([hash_word(b"\n")], np.uint64)  # no word holds a line end


def tokens(text: str | None) -> np.ndarray:
    """Hashes of a text's words and its end."""
    return np.concatenate([word_hashes(text), END]).view(np.int64)


def hashed_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id``, ``held_out``, the packed ``tokens`` of the text and a ``row`` number, which is
    unique where ids are not."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="text").assign(tokens=[tokens(t).tobytes() for t in batch["text"]])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", held_out.alias("held_out"), "text")
    return stored(map_texts(rows, pack, "row long, doc_id long, held_out boolean, tokens binary"), "tokens")


def word_counts(hashed: DataFrame) -> DataFrame:
    """(``word``, ``n``): how often each word, by its hash, occurs in all of ``hashed``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.unique(np.frombuffer(b"".join(batch["tokens"]), np.int64), return_counts=True)
            yield pd.DataFrame({"word": found[0], "n": found[1]})

    return map_texts(hashed.select("tokens"), count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent(counts: DataFrame, most: int = FREQUENT_WORDS) -> pd.DataFrame:
    """At most ``most`` of the words, all those above some count, the most frequent first."""
    level = F.floor(F.log2("n") * 8).cast("int")
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # a few hundred at most
    total, lowest = 0, 1 << 30
    for row in levels:
        total += row["count"]
        if total > most:
            break
        lowest = row["level"]
    return counts.where(level >= lowest).toPandas().sort_values(["n", "word"], ascending=[False, True])


class Scorer:
    """The network and the counts of frequent words."""

    def __init__(self, words: pd.DataFrame, total: int, distinct: int):
        known = words["word"].to_numpy("int64")
        self.known, self.counts = pd.Index(known), np.append(words["n"].to_numpy("int64"), 0)
        inside = words["n"].to_numpy("float64")[:VOCABULARY]
        # What is left for words outside the vocabulary, each with half a count more.
        self.rest = total - inside.sum() + 0.5 * (distinct - len(inside) + 1)
        self.all = total + 0.5 * (distinct + 1)
        self.network = GatedModel(inside, self.rest)

    def look_up(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Network word and count of each token; the count is 0 for words that aren't frequent."""
        at = self.known.get_indexer(found)  # -1 for words that aren't frequent
        return np.where((at < 0) | (at > OTHER), OTHER, at), self.counts[at]

    def number(self, texts: pd.Series) -> pd.DataFrame:
        """Each text as packed network words (``ids``), with what the counts say about it."""
        found = np.frombuffer(b"".join(texts), np.int64)
        places, counts = self.look_up(found)
        logs = np.log10(counts + 0.5)
        inside, ids = places != OTHER, places.astype("int16")
        rows, start = [], 0
        for end in np.cumsum(texts.map(len).to_numpy(int) // 8):
            own = slice(start, end)
            frequent, others = counts[own] > 0, ~inside[own]
            outside = logs[own][others & frequent].sum() - others.sum() * math.log10(self.rest)
            rows.append((end - start, frequent.sum(), logs[own][frequent].sum(), outside, found[own][~frequent], ids[own].tobytes()))
            start = end
        return pd.DataFrame(rows, columns=["n_tokens", "n_frequent", "base", "outside", "rare", "ids"], index=texts.index)


def unpack(ids: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(i, "int16").astype(int) for i in ids]


def fit_network(network: GatedModel, numbered: DataFrame, total: int) -> GatedModel:
    """``network`` fitted on all texts of ``numbered`` (``row``, ``ids``), ``total`` tokens.  Each
    round reads its share of the texts; the driver gets sums of weights, never texts."""
    tasks = max(1, total // (ROUNDS * TASK_TOKENS))
    for number in range(ROUNDS):
        shared = numbered.sparkSession.sparkContext.broadcast(network)
        rate = 0.01 * (1 - number / ROUNDS)

        def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own = shared.value.with_weights(shared.value.weights())
            read = own.fit((unpack(b["ids"]) for b in batches if len(b)), rate)
            if read:
                yield pd.DataFrame({"read": [read], "weights": [own.weights().tobytes()]})

        texts = numbered.where(F.col("row") % ROUNDS == number).select("ids").coalesce(tasks)
        read, weights = (map_texts(texts, fit, "read long, weights binary").rdd
                         .map(lambda r: (r["read"], np.frombuffer(r["weights"], np.float32) * np.float32(r["read"])))
                         .treeAggregate((0, np.float32(0)), add_pairs, add_pairs))
        if read:
            network = network.with_weights(weights / read)
    return network


def add_pairs(a: tuple, b: tuple) -> tuple:
    return a[0] + b[0], a[1] + b[1]


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score every whole text, learning from the rows where ``held_out`` is false.

    One row per row of ``docs``: ``n_tokens`` (words and one end), ``n_known`` (those met in
    training), ``train_tokens``, ``base_score`` (log10 probability under smoothed word counts)
    and ``score`` (under the network).  A null text counts as empty.  Ids may repeat or be null.
    """
    hashed = hashed_texts(docs, held_out)
    counts = stored(word_counts(hashed.where("not held_out")), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    scorer = Scorer(frequent(counts), total, distinct)
    every = math.log10(scorer.all)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(scorer)  # FREQUENT_WORDS counts

    def number(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop(columns="tokens").join(shared.value.number(batch["tokens"]))

    numbered = stored(map_texts(hashed, number, "row long, doc_id long, held_out boolean, n_tokens long, n_frequent long, "
                                "base double, outside double, rare array<long>, ids binary"), "word-numbers")
    network = context.broadcast(fit_network(scorer.network, numbered.where("not held_out"), total))

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.drop(columns="ids").assign(inside=network.value.score(unpack(batch["ids"])) / math.log(10))

    judged = map_texts(numbered.drop("rare", "held_out"), judge, "row long, doc_id long, n_tokens long, n_frequent long, "
                       "base double, outside double, inside double")
    rare = (numbered.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("extra")))
    extra = F.coalesce("extra", F.lit(0.0))
    return judged.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + extra - F.col("n_tokens") * every).alias("base_score"),
        (F.col("inside") + F.col("outside") + extra).alias("score"))
