"""Toxicity grades from a cumulative-link ordinal regression.

P(grade > k) = sigmoid(score(text) - threshold[k]): all thresholds share one score, a sum of
weights over the distinct words of the text.  A word's weight is the sum of the weights of
its hashed features, the word and its first letters, so unseen forms of a known stem count.
Only the features that tell grades apart best have a weight: thousands of common words would
drown the few that matter, and the fit would not converge.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.llm.features import labelled_sample, sigmoid
from retailstar.llm.tables import Remembered, map_texts

FEATURES = 1 << 17
WEIGHTED = 1 << 11  # features that get a weight
STEMS = (4, 5, 6)
EVERY = 20  # steps between two looks at the loss
words_of = re.compile(rb"[a-z0-9\x80-\xff]+").findall


def distinct_words(text: str | None) -> set[bytes]:
    return set(words_of((text or "").lower().encode()))


def word_features(word: bytes) -> list[int]:
    letters = word.decode("utf-8", "replace")
    stems = [b"^" + letters[:n].encode() for n in STEMS if len(letters) >= n]
    return [zlib.crc32(f) % FEATURES for f in (word, *stems)]


def telling(ids: np.ndarray, rows: np.ndarray, ranks: np.ndarray, most: int = WEIGHTED) -> np.ndarray:
    """The feature ids whose presence goes with a rank above some level more often than chance
    alone would explain, at most the ``most`` strongest.  ``ids`` and ``rows``: the features that
    occur and their texts; ``ranks``: the grade of each text, counted from 0."""
    held = np.bincount(ids) / len(ranks)
    best = np.zeros(len(held))  # in standard deviations
    for level in range(1, ranks.max() + 1):
        over = (ranks >= level) - (ranks >= level).mean()
        best = np.maximum(best, np.abs(np.bincount(ids, over[rows])) / np.sqrt(np.maximum(held * (1 - held), 1e-9) * (over @ over)))
    # The strongest of n features without any meaning is expected at about sqrt(2 ln n).
    found = np.flatnonzero(best > np.sqrt(2 * np.log(max(np.count_nonzero(held), 2))))
    return np.sort(found[np.argsort(-best[found], kind="stable")[:most]])


class ToxicityModel(Remembered):
    """Feature weights and thresholds.  As a dict it holds the weights of words met so far."""

    most = 200_000

    def __init__(self, weights: np.ndarray, thresholds: np.ndarray, grades: list[int]):
        super().__init__()
        self.weights, self.thresholds, self.grades = weights, thresholds, grades

    def __reduce__(self):
        return ToxicityModel, (self.weights, self.thresholds, self.grades)

    @classmethod
    def fit(cls, features: list[np.ndarray], grades: np.ndarray, row_weights: np.ndarray,
            steps: int = 2000, decay: float = 1e-4, least_gain: float = 1e-2) -> ToxicityModel:
        """Maximum likelihood by Adam, over weights and thresholds alike.  ``features``: the
        feature ids of each text.  The fit ends when ``EVERY`` steps lower the mean loss by less
        than the share ``least_gain``, or after ``steps``."""
        levels = sorted(set(grades.tolist()))
        rank = np.searchsorted(levels, grades)
        ids = np.concatenate(features)
        rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
        used = telling(ids, rows, rank)
        chosen = np.isin(ids, used)
        ids, rows = np.searchsorted(used, ids[chosen]), rows[chosen]
        share = row_weights / row_weights.sum()
        at, cuts = np.arange(len(features)), len(levels) - 1
        # One row of parameters: a weight for each feature that occurs, then the thresholds.
        values = np.concatenate([np.zeros(len(used)), np.arange(1.0, len(levels))])
        first, second = np.zeros((2, len(values)))
        before = np.inf
        for step in range(1, steps + 1):
            thresholds = values[len(used):]
            score = np.bincount(rows, weights=values[ids], minlength=len(features))
            over = sigmoid(score[:, None] - np.concatenate([[-np.inf], thresholds, [np.inf]]))
            low, high = over[at, rank], over[at, rank + 1]
            chance = np.maximum(low - high, 1e-9)
            if step % EVERY == 0:
                loss = -(share * np.log(chance)).sum() + decay / 2 * (values[:len(used)] ** 2).sum()
                if before - loss < least_gain * loss:
                    break
                before = loss
            low, high = share / chance * low * (1 - low), share / chance * high * (1 - high)
            gradient = np.bincount(ids, weights=(low - high)[rows], minlength=len(values)).astype(float)
            gradient[:len(used)] -= decay * values[:len(used)]
            drop = np.bincount(rank, low, len(levels) + 1) - np.bincount(rank + 1, high, len(levels) + 1)
            gradient[len(used):] = -drop[1:1 + cuts]
            first = 0.9 * first + 0.1 * gradient
            second = 0.99 * second + 0.01 * gradient ** 2
            values += 0.05 * first / (1 - 0.9 ** step) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
            values[len(used):] = np.maximum.accumulate(values[len(used):])
        weights = np.zeros(FEATURES)
        weights[used] = values[:len(used)]
        thresholds = values[len(used):]
        return cls(weights, thresholds, levels)

    def __missing__(self, word: bytes) -> float:
        weight = float(self.weights[word_features(word)].sum())
        self.remember(word, weight)
        return weight

    def chances(self, text: str | None) -> np.ndarray:
        """Probability of each grade."""
        score = sum(map(self.__getitem__, distinct_words(text)))
        over = np.concatenate([[1.0], sigmoid(score - self.thresholds), [0.0]])
        return over[:-1] - over[1:]

    def severity(self, text: str | None) -> tuple[int | None, float | None]:
        """The most likely grade and the expected one."""
        if not self.grades:
            return None, None
        chances = self.chances(text)
        return self.grades[int(chances.argmax())], float(chances @ self.grades)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, grade: str = "toxic", rows_per_grade: int = 4000) -> ToxicityModel:
    """Fit on the documents that ``labels`` (``doc_id`` and a whole-number ``grade``, higher is
    worse) covers, at most ``rows_per_grade`` of each grade; grades keep the weight that they
    have among all labels.  Only hashed features come to the driver."""
    labels = labels.select("doc_id", F.col(grade).cast("int").alias("grade")).where("grade is not null")
    counts = {r["grade"]: r["count"] for r in labels.groupBy("grade").count().collect()}
    chosen = labelled_sample(labels, "doc_id", "grade", rows_per_grade)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by rows_per_grade

    def featurise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [np.array([f for w in sorted(distinct_words(t)) for f in word_features(w)], "int32").tobytes() for t in batch["text"]]
            yield pd.DataFrame({"grade": batch["grade"], "ids": ids})

    rows = map_texts(sample.select("text", "grade"), featurise, "grade int, ids binary").toPandas()
    if rows.empty:
        return ToxicityModel(np.zeros(FEATURES), np.zeros(0), [])
    weights = rows["grade"].map(counts) / rows.groupby("grade")["grade"].transform("size")
    return ToxicityModel.fit([np.frombuffer(b, "int32") for b in rows["ids"]], rows["grade"].to_numpy(), weights.to_numpy())


def grade_toxicity(docs: DataFrame, model: ToxicityModel, reject_from: float = 0.5) -> DataFrame:
    """``doc_id``, ``grade`` (the most likely), ``severity`` (the expected grade) and
    ``rejected`` (severity of at least ``reject_from``) for every document, from its whole
    text.  A null text counts as empty.  Without any label grade and severity are null and
    nothing is rejected."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES weights

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.severity(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "grade": pd.array([f[0] for f in found], "Int32"),
                                "severity": pd.array([f[1] for f in found], "Float64")})

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("grade int, severity double")])
    return (map_texts(docs.select("doc_id", "text"), judge, schema)
            .withColumn("rejected", F.coalesce(F.col("severity") >= reject_from, F.lit(False))))
