"""Language model, language identification and toxicity (all texts are made up for the tests)."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailstar.llm.gated_model import OTHER, START, GatedModel
from retailstar.llm.language_id import codewords, identify_languages, train_language_model
from retailstar.llm.language_model import score_documents
from retailstar.llm.toxicity import ToxicityModel, distinct_words, grade_toxicity, train_toxicity_model, word_features

rng = random.Random(3)
SYLLABLES = {"aa": ["the", "ing", "ed", "wh"], "bb": ["que", "los", "ci", "ra"], "cc": ["sch", "ung", "ei", "z"]}


def prose(lang: str, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_gradients_match_differences():
    model = GatedModel(np.arange(200.0, 0, -1), 50.0)
    model.p = {k: v.astype("float64") for k, v in model.p.items()}
    for name in ("to_class", "to_word"):
        model.p[name] += np.random.default_rng(2).normal(0, 0.3, model.p[name].shape)
    block = np.array([[START, 3, 70, OTHER, 5, START, 9], [START, 1, 1, 199, START, 2, 3]])

    def value() -> float:
        texts = [[3, 70, OTHER, 5], [9], [1, 1, 199], [2, 3]]
        return float(model.score([np.array(t) for t in texts]).sum()) / 10

    grads, _ = model._window(np.zeros((2, model.p["to_class"].shape[0])), block)
    for name, at in [("inputs", (3, 5)), ("inputs", (START, 50)), ("recurrent", (2, 7)), ("recurrent", (4, 60)), ("to_class", (1, 0)),
                     ("class_bias", (64,)), ("to_word", (0, 3, 5)), ("word_bias", (1, 6))]:
        old = model.p[name][at]
        model.p[name][at] = old + 1e-4
        high = value()
        model.p[name][at] = old - 1e-4
        low = value()
        model.p[name][at] = old
        assert math.isclose(grads[name][at], (high - low) / 2e-4, rel_tol=2e-3, abs_tol=1e-6), name


def test_scores_and_counts_of_whole_texts(spark):
    texts = [prose(rng.choice(["aa", "bb"]), rng.randint(5, 300)) for _ in range(300)] + [None, "", "neverseen words", "THE the"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = score_documents(docs, F.col("doc_id") % 4 == 3).collect()
    cut = [(t or "").lower().split() + [None] for t in texts]
    counts = Counter(w for i, words in enumerate(cut) if i % 4 != 3 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    for r in found:
        words = cut[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    held_out = [r for r in found if r.doc_id % 4 == 3]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_scores_without_training_texts_and_without_rows(spark):
    docs = spark.createDataFrame([(1, "word " * 200_000), (1, None), (None, "other")], "doc_id long, text string")
    found = {r.n_tokens: r for r in score_documents(docs, F.lit(True)).collect()}
    assert set(found) == {200_001, 1, 2}
    assert all((r.n_known, r.train_tokens) == (0, 0) and math.isfinite(r.score) and abs(r.base_score) < 1e-6 for r in found.values())
    assert score_documents(docs.limit(0), F.lit(False)).collect() == []


def test_network_learns_from_every_text(spark):
    """A phrase that only the texts with the last hashes of their ids hold is learned too."""
    ids = [r.id for r in spark.range(2400).orderBy(F.xxhash64("id"), "id").collect()]
    phrase = "one two three four five six seven eight nine ten"
    rows = [(i, prose("aa", 20) if n < 1600 else phrase) for n, i in enumerate(ids)] + [(9000, phrase)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_documents(docs, F.col("doc_id") == 9000).where("doc_id = 9000").first()
    assert found.score > 0.5 * found.base_score


def test_every_word_is_predicted_once(monkeypatch):
    seen = []
    window = GatedModel._window
    monkeypatch.setattr(GatedModel, "_window", lambda self, state, block: seen.extend(block[:, 1:].ravel()) or window(self, state, block))
    texts = [np.arange(n) for n in (1, 7, 4000, 30, 2)]
    assert GatedModel(np.ones(4096), 1.0).fit([texts, texts[:1]]) == 4041
    assert Counter(w for w in seen if w != START) == Counter(np.concatenate([*texts, texts[0]]).tolist())


def test_languages_of_held_out_texts(spark):
    rows = [(i, prose(lang, rng.randint(5, 80)), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    rows += [(900, None, "aa"), (901, "12 34 !", "bb"), (902, prose("aa", 20000), None), (903, prose("cc", 9), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id % 3 < 3 and doc_id < 90 or doc_id > 899"))
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    right = [found[i].lang_pred == lang for i, _, lang in rows if 90 <= i < 900]
    assert np.mean(right) > 0.95
    assert [found[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "aa", "cc"]
    assert all(0 <= r.score <= 1 for r in found.values())
    nothing = identify_languages(docs, train_language_model(docs.where("doc_id < 0")))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


@pytest.mark.parametrize("classes", [2, 3, 5, 9, 40])
def test_codewords_differ(classes):
    code = codewords(classes)
    apart = [(a != b).sum() for i, a in enumerate(code) for b in code[:i]]
    assert min(apart) >= (1 if classes == 2 else 2) and (np.abs(code.sum(axis=0)) < classes).all()


@pytest.mark.parametrize("seed", range(10))
def test_toxicity_fit_converges(seed):
    draw = random.Random(seed)
    marks = ["", "grubl", "snark"]
    texts = [f"{prose('aa', draw.randint(3, 60))} {marks[i % 3] + draw.choice('aeiou') * (i % 3 > 0)}" for i in range(300)]
    grades = np.arange(300) % 3
    features = [np.array([f for w in sorted(distinct_words(t)) for f in word_features(w)]) for t in texts[:200]]
    model = ToxicityModel.fit(features, grades[:200], np.ones(200))
    assert np.mean([model.severity(t)[0] == g for t, g in zip(texts[200:], grades[200:])]) > 0.95


def test_toxicity_finds_one_word_in_long_texts():
    """One insult among up to 1500 other words decides the grade."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(5000)]
    texts = [" ".join([*draw.choices(words, k=draw.randint(100, 1500)), *["snark", "grubl", "plonk"][i % 3:][:i % 5 == 0]]) for i in range(1500)]
    grades = (np.arange(1500) % 5 == 0).astype(int)
    features = [np.array([f for w in sorted(distinct_words(t)) for f in word_features(w)]) for t in texts[:1000]]
    model = ToxicityModel.fit(features, grades[:1000], np.ones(1000))
    found = np.array([model.severity(t)[0] for t in texts[1000:]])
    assert (found[grades[1000:] == 1] == 1).mean() > 0.95 and (found[grades[1000:] == 0] == 0).mean() > 0.95


def test_toxicity_learns_from_texts_without_words():
    model = ToxicityModel.fit([np.zeros(0, int)] * 4, np.array([0, 0, 0, 1]), np.ones(4))
    assert model.severity("any")[0] == 0


def test_toxicity_grades_keep_their_order(spark):
    """Three grades; ``grubl-`` marks mild and ``snark-`` severe insults."""
    rows, labels = [], []
    for i in range(300):
        grade = i % 3
        mark = ["", "grubl" + rng.choice("aeiou"), "snark" + rng.choice("aeiou")][grade]
        rows.append((i, f"{prose('aa', rng.randint(3, 60))} {mark} {prose('aa', 5)}"))
        labels.append((i, grade if i < 200 else None))
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    model = train_toxicity_model(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert (np.diff(model.thresholds) >= 0).all()
    found = {r.doc_id: r for r in grade_toxicity(docs, model).collect()}
    assert np.mean([found[i].grade == i % 3 for i in range(200, 300)]) > 0.95
    means = [np.mean([found[i].severity for i in range(200, 300) if i % 3 == g]) for g in range(3)]
    assert means[0] < 0.3 < means[1] < 1.5 < means[2]
    assert found[900].severity == found[901].severity
    none = grade_toxicity(docs, train_toxicity_model(docs, spark.createDataFrame([], "doc_id long, toxic int"))).first()
    assert none.severity is None and not none.rejected
    assert isinstance(model, ToxicityModel)
