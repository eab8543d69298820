"""Collocations: phrases whose words occur together far more often than apart.

Frequent phrases are found by partitioning the corpus into a few shards, whatever its size.
A phrase that occurs ``support`` times in all must reach a proportional part of that in at least
one shard, so each shard is mined completely at its lowered support and only the phrases found
in some shard are counted in the whole corpus, exactly.

1. Mining: tasks count the hashes of all phrases, and the counts of a shard meet by hash range.
   A shard's part is measured in each range by the phrases that it holds there.
2. The hashes frequent in any shard become a bit map of fixed size.  Other phrases may share
   their bits; they are counted as well and then dropped, so nothing depends on the map's size.
3. Counting: phrases with a set bit are counted by their words over all texts.

Scores, cuts and the phrases hidden in longer ones follow from those counts by joins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.shingles import hash_word, joined
from retailstar.llm.tables import map_texts, stored, text_or_empty

LONGEST = 4  # words
SHARD_SUPPORT = 5  # average support in a shard; fixes the number of shards
MAP_BITS = 27
RANGE_BYTES = 1 << 20  # text for each range of hashes; a task of the mining holds one range
HELD = 1_500_000  # phrases that a task counts at a time
PORTION = 1 << 20  # characters of text that a task cuts into words at a time

# Marks that end a piece become line ends, tabs become spaces.
MARKS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r\t", b"\n" * 10 + b" ")
END = np.uint64(hash_word(b"\n"))


def portions(batch: pd.DataFrame) -> Iterator[tuple[str, list[str]]]:
    """The texts of each language, about ``PORTION`` characters at a time."""
    for lang, texts in batch.groupby("lang")["text"]:
        for _, part in texts.groupby(texts.str.len().cumsum() // PORTION):
            yield lang, list(part)


def words_of(texts: list[str]) -> list[bytes]:
    """The words of all texts in order, A to Z lower-cased, with a line end after each piece."""
    text = "\n".join(texts).encode().lower().translate(MARKS).replace(b"\n", b" \n ")
    return list(filter(None, text.split(b" ")))


def runs(words: list[bytes], lang: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length the places of all phrases, which never cross a line end, and their hashes."""
    single = np.fromiter(map(hash_word, words), np.uint64, len(words))
    inside = single != END
    run, whole = joined(np.full(len(single), hash_word(lang.encode()), np.uint64), single), inside
    for length in range(1, LONGEST + 1):
        if length > 1:
            run, whole = joined(run[:-1], single[length - 1:]), whole[:-1] & inside[length - 1:]
        places = np.flatnonzero(whole)
        yield length, places, run[places]


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return keys[starts], np.add.reduceat(counts[order], starts)


def locally_frequent(ranges: int, support: int):
    """For the phrases of one range of hashes, the bits of those frequent in some shard."""
    size = (1 << MAP_BITS) // ranges

    def mine(part: pd.DataFrame) -> pd.DataFrame:
        held, bits = part["n"].sum(), np.zeros(size, bool)
        for _, shard in part.groupby("shard"):
            keys, counts = add_up(np.frombuffer(b"".join(shard["keys"]), np.uint32), np.frombuffer(b"".join(shard["counts"]), np.uint32).astype(np.int64))
            # Whole numbers: a phrase is in if its count is at least the shard's part of the support.
            frequent = keys[counts * int(held) >= support * int(shard["n"].sum())]
            bits[frequent.astype(np.uint64) * np.uint64(size) >> np.uint64(32)] = True
        return pd.DataFrame({"part": [int(part["part"].iloc[0])], "bits": [np.packbits(bits).tobytes()]})

    return mine


def candidate_map(docs: DataFrame, support: int) -> np.ndarray:
    """A bit for each value of the first ``MAP_BITS`` bits of a hash, set for all phrases frequent in
    some shard."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    power = min(20, max(3, (size // RANGE_BYTES).bit_length()))
    ranges, shards = 1 << power, max(1, support // SHARD_SUPPORT)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId() % shards

        def ranked(held: list[np.ndarray]) -> pd.DataFrame:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            ends = np.searchsorted(keys >> np.uint64(64 - power), np.arange(ranges + 1))
            rest = (keys >> np.uint64(32 - power)).astype(np.uint32)
            rows = [(p, shard, int(counts[a:b].sum()), rest[a:b].tobytes(), counts[a:b].astype(np.uint32).tobytes())
                    for p, (a, b) in enumerate(zip(ends, ends[1:])) if b > a]
            return pd.DataFrame(rows, columns=["part", "shard", "n", "keys", "counts"])

        held: list[np.ndarray] = []
        for batch in batches:
            for lang, texts in portions(batch):
                held += [found for _, _, found in runs(words_of(texts), lang) if len(found)]
                if sum(map(len, held)) >= HELD:
                    yield ranked(held)
                    held = []
        if held:
            yield ranked(held)

    counted = map_texts(docs, count, "part int, shard int, n long, keys binary, counts binary")
    found = counted.groupBy("part").applyInPandas(locally_frequent(ranges, support), "part int, bits binary")
    bits = np.zeros((ranges, (1 << MAP_BITS) // ranges // 8), np.uint8)
    for row in found.collect():  # 2 ** MAP_BITS bits in all
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def phrase_counts(docs: DataFrame, support: int) -> DataFrame:
    """``lang``, ``phrase`` (words joined by spaces), ``size`` in words and ``n`` of every phrase of up
    to ``LONGEST`` words that occurs at least ``support`` times; a row of size 0 for each language
    has the number of all its words."""
    shared = docs.sparkSession.sparkContext.broadcast(candidate_map(docs, support))  # 2 ** MAP_BITS bits

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in portions(batch):
                words, rows = words_of(texts), []
                for length, places, found in runs(words, lang):
                    if length == 1:
                        rows.append(("", 0, len(found)))
                    at = found >> np.uint64(64 - MAP_BITS)
                    hit = np.flatnonzero(shared.value[at >> np.uint64(3)] & (np.uint8(128) >> (at & np.uint64(7)).astype(np.uint8)))
                    _, first, counts = np.unique(found[hit], return_index=True, return_counts=True)
                    rows += [(b" ".join(words[p:p + length]).decode(), length, n) for p, n in zip(places[hit[first]].tolist(), counts.tolist())]
                yield pd.DataFrame(rows, columns=["phrase", "size", "n"]).assign(lang=lang)

    counted = map_texts(docs, count, "lang string, phrase string, size int, n long")
    return counted.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where((F.col("n") >= support) | (F.col("size") == 0))


def exact(value: Column) -> Column:
    return value.cast("decimal(38,0)")


def collocations(docs: DataFrame, support: int = 30, most: int = 2000, hidden_from: int = 80) -> DataFrame:
    """The ``most`` best phrases of two to four words of each language.

    ``a``: how often the phrase occurs; ``l`` and ``r``: the counts of its two parts where it is cut
    to the lowest ``score``, 2,000,000 a / (l + r) rounded down; ``n``: the language's words.
    Phrases within a longer one that occurs at least ``hidden_from`` percent as often are left
    out.  A null text counts as empty and a null language as ``und``."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().alias("text"))
    counts = stored(phrase_counts(docs, support), "phrase-counts")
    part = counts.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("f"))
    words = F.split("phrase", " ")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))

    def piece(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    cuts = phrases.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", piece(F.lit(1), F.col("k")).alias("first"), piece(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    cuts = (cuts.join(part.select("lang", F.col("part").alias("first"), F.col("f").alias("l")), ["lang", "first"])
            .join(part.select("lang", F.col("part").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]))
    score = F.call_function("div", exact(F.col("a")) * 2_000_000, exact(F.col("l")) + exact(F.col("r")))
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").select("lang", "a", "size", "words", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    longer = inner.groupBy("lang", piece(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longest"))
    shown = best.join(longer, ["lang", "phrase"], "left").where(
        F.isnull("longest") | (exact(F.col("longest")) * 100 < exact(F.col("a")) * hidden_from))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = shown.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    total = counts.where("size = 0").select("lang", F.col("n").alias("total"))
    return ranked.join(F.broadcast(total), "lang").select(  # a row for each language
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
