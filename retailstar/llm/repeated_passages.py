"""Passages of at least 50 words that occur more than once in a corpus.

Found by hashing; no suffixes are sorted.  Each 50-word window has a minimiser, the place in it
whose 20-word run has the smallest hash.  Equal windows have equal minimisers, so only runs
that are a minimiser in more than one place can belong to a repeat; the others are dropped
after one narrow count.

The windows around each run that is left are then matched by their own hash, which finds all
repeats and needs no pair of documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.llm.shingles import run_hashes, word_hashes
from retailstar.llm.tables import map_texts, stored

PASSAGE = 50
RUN = 20


def minimisers(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``PASSAGE`` words the place of its minimiser, and the hashes of all runs."""
    runs = run_hashes(words, RUN)
    if len(words) < PASSAGE:
        return np.zeros(0, int), runs
    views = np.lib.stride_tricks.sliding_window_view(runs, PASSAGE - RUN + 1)
    return views.argmin(axis=1) + np.arange(len(views)), runs


def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            words = word_hashes(text)
            places, runs = minimisers(words)
            rows.append((doc_id, len(words), runs[np.unique(places)].view(np.int64)))
        yield pd.DataFrame(rows, columns=["doc_id", "n_words", "runs"])


def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The windows whose minimiser is one of the shared runs."""
    for batch in batches:
        rows = []
        for doc_id, text, shared in zip(batch["doc_id"], batch["text"], batch["shared"]):
            words = word_hashes(text)
            places, runs = minimisers(words)
            starts = np.flatnonzero(np.isin(runs.view(np.int64)[places], shared))
            rows.append((doc_id, starts, run_hashes(words, PASSAGE).view(np.int64)[starts]))
        yield pd.DataFrame(rows, columns=["doc_id", "starts", "windows"])


def spans(starts: np.ndarray) -> list[dict]:
    """Word ranges covered by the windows that begin at ``starts``."""
    starts = np.sort(starts)
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > PASSAGE) + 1
    return [{"start": int(part[0]), "end": int(part[-1]) + PASSAGE} for part in np.split(starts, breaks)]


def merge_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        repeats, later = batch["starts"].map(spans), batch["later"].map(spans)
        count = lambda found: sum(s["end"] - s["start"] for s in found)
        yield pd.DataFrame({"doc_id": batch["doc_id"], "n_repeated": repeats.map(count), "n_later": later.map(count),
                            "repeats": repeats, "later": later})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_words``, ``n_repeated`` (words inside a 50-word run that also
    occurs elsewhere, in this document or another), ``n_later`` (the same, leaving out the
    first place of each run, by document id and position), and both as word ranges in
    ``repeats`` and ``later``.  Removing ``later`` keeps one copy of everything.

    Words are runs without white space, A to Z lower-cased.  A null text counts as empty; one
    with fewer than 50 words has no repeats.  Ids must be unique.
    """
    retained = stored(map_texts(docs.select("doc_id", "text"), suffixes, "doc_id long, n_words long, runs array<long>"), "suffixes")
    runs = retained.select("doc_id", F.explode("runs").alias("run"))
    again = runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run")
    shared = runs.join(again, "run").groupBy("doc_id").agg(F.collect_set("run").alias("shared"))
    found = stored(map_texts(docs.select("doc_id", "text").join(shared, "doc_id"), windows,
                             "doc_id long, starts array<long>, windows array<long>"), "passage-windows")
    places = (found.select("doc_id", F.explode(F.arrays_zip("starts", "windows")).alias("w"))
              .select("doc_id", F.col("w.starts").alias("start"), F.col("w.windows").alias("window")))
    groups = (places.groupBy("window").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start")).alias("first"))
              .where("n > 1"))
    later = F.when(F.struct("doc_id", "start") != F.col("first"), F.col("start"))
    hits = (places.join(groups, "window").groupBy("doc_id")
            .agg(F.collect_list("start").alias("starts"), F.collect_list(later).alias("later")))
    span = "array<struct<start:long,end:long>>"
    merged = hits.mapInPandas(merge_windows, f"doc_id long, n_repeated long, n_later long, repeats {span}, later {span}")
    return retained.select("doc_id", "n_words").join(merged, "doc_id", "left").select(
        "doc_id", "n_words", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_repeated", "n_later")],
        *[F.coalesce(c, F.array().cast(span)).alias(c) for c in ("repeats", "later")])
