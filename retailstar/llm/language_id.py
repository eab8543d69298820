"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  One linear classifier per bit reads the byte
trigrams of a text; the language whose codeword gives the least loss over all bits wins,
so a few wrong bits do no harm.  When the runner-up is close the result is ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.llm.features import labelled_sample, sigmoid
from retailstar.llm.tables import map_texts

FEATURES = 4096
CHUNK = 1 << 20
UNKNOWN = "und"


def trigram_counts(text: str) -> np.ndarray:
    """Hashed counts of the byte trigrams of a whole text, lower-cased and framed by spaces."""
    raw = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    counts = np.zeros(FEATURES)
    for start in range(0, len(raw) - 2, CHUNK):
        b = raw[start:start + CHUNK + 2].astype(np.uint32)
        mixed = (b[:-2] * 65536 + b[1:-1] * 256 + b[2:]) * np.uint32(2654435761)
        counts += np.bincount(mixed >> 20, minlength=FEATURES)
    return counts


def normalised(counts: np.ndarray) -> np.ndarray:
    """Square roots of the counts, scaled to length 1, so that long and short texts compare."""
    roots = np.sqrt(counts)
    return roots / np.maximum(np.linalg.norm(roots, axis=-1, keepdims=True), 1e-9)


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 per class.  Up to five classes get every split of the classes
    in two; more get random splits whose rows lie far apart."""
    if classes <= 5:
        splits = np.arange(1, max(2, 2 ** (classes - 1)))
        bits = (splits[None, :] >> np.arange(classes)[:, None]) & 1
        return np.where(bits, 1.0, -1.0)
    rng = np.random.default_rng(seed)
    width = int(np.ceil(10 * np.log2(classes)))
    tries = [np.where(rng.random((classes, width)) < 0.5, 1.0, -1.0) for _ in range(200)]
    return max(tries, key=lambda code: width - (code @ code.T - 2 * width * np.eye(classes)).max())


class LanguageModel:
    """Weights of the bit classifiers and the codewords of the learned languages."""

    def __init__(self, languages: list[str], weights: np.ndarray, code: np.ndarray, trust: np.ndarray):
        self.languages, self.weights, self.code, self.trust = languages, weights, code, trust

    @classmethod
    def fit(cls, counts: np.ndarray, labels: list[str], steps: int = 200, decay: float = 1e-5) -> LanguageModel:
        languages = sorted(set(labels))
        code = codewords(len(languages))
        # Single precision throughout: mixed types would copy the whole sample in every step.
        x = normalised(counts.astype("float32"))
        target = code[[languages.index(v) for v in labels]].astype("float32")
        weights = np.zeros((FEATURES, code.shape[1]), "float32")
        speed = np.zeros_like(weights)
        for _ in range(steps):  # logistic loss, gradient descent with momentum
            pull = x.T @ (target * sigmoid(-target * (x @ weights))) / len(x) - decay * weights
            speed = 0.9 * speed + 4.0 * pull
            weights += speed
        trust = np.maximum((np.sign(x @ weights) == target).mean(axis=0) - 0.5, 1e-3)
        return cls(languages, weights, code, trust / trust.mean())

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the runner-up is close."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        out = normalised(trigram_counts(text)) @ self.weights
        loss = np.log1p(np.exp(np.clip(-self.code * out, -40, 40))) @ self.trust
        share = np.exp(loss.min() - loss)
        share /= share.sum()
        best = int(share.argmax())
        return self.languages[best], float(share[best]), bool(np.sort(share)[-2:][0] > share[best] / 2 and len(share) > 1)


def train_language_model(docs: DataFrame, max_rows: int = 4000) -> LanguageModel:
    """Fit on ``docs`` (``doc_id``, ``text``, ``lang``), at most ``max_rows`` of them, dealt
    evenly over the languages.  Only their trigram counts come to the driver."""
    labelled = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    languages = labelled.select("lang").distinct().count()
    chosen = labelled_sample(labelled.select("doc_id", "lang"), "doc_id", "lang", max(1, max_rows // max(1, languages)))
    sample = labelled.drop("lang").join(F.broadcast(chosen), "doc_id")  # max_rows bounds the broadcast side

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "counts": [trigram_counts(t).astype("float32").tobytes() for t in batch["text"]]})

    rows = map_texts(sample.select("text", "lang"), count, "lang string, counts binary").toPandas()
    if rows.empty:
        return LanguageModel([], np.zeros((FEATURES, 0)), np.zeros((0, 0)), np.zeros(0))
    return LanguageModel.fit(np.stack([np.frombuffer(c, "float32") for c in rows["counts"]]), rows["lang"].tolist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``ambiguous`` for every document, from its
    whole text alone.  A text that is null or has no letter is ``und`` with score 0, as is
    every text when nothing was learned."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # FEATURES times the bits

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [f[0] for f in found],
                                "score": [f[1] for f in found], "ambiguous": [f[2] for f in found]})

    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("lang_pred string, score double, ambiguous boolean")])
    return map_texts(docs.select("doc_id", "text"), predict, schema)
