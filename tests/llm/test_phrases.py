"""Collocations against counts of every phrase (all texts are made up for the tests)."""

import random
import re
from collections import Counter

import pytest

from retailstar.llm import phrases
from retailstar.llm.phrases import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute_force(rows, support, most):
    counts, total = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        chosen = [(p, a) for p, a in found.items() if len(p) > 1 and a >= support]
        hidden = {p[i:i + n] for p, f in chosen for n in range(2, len(p)) for i in range(len(p) - n + 1) if 100 * f >= 80 * found[p[i:i + n]]}
        ranked = []
        for p, a in chosen:
            score, _, l, r = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            if p not in hidden:
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:most])]
    return sorted(out)


def corpus(count: int, seed: int = 1):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcé", k=draw.randint(1, 4))) for _ in range(60)]
    rows = []
    for _ in range(count):
        text = []
        for _ in range(draw.randint(0, 60)):
            text.append(draw.choice([draw.choice(words), "New York", "in the city of", "in  the\tCity", words[0], "THE end\x0b"]))
            text.append(draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ", "\x1c"]))
        rows.append((draw.choice(["aa", "bb", None]), "".join(text)))
    return rows + [("aa", None), ("cc", ""), ("dd", "only once, here"), ("aa", "stop. " * 50), ("bb", "go " * 5000)]


@pytest.mark.parametrize("support, most, held", [(30, 2000, 4_000_000), (12, 9, 500), (1, 40, 2000)])
def test_collocations_equal_brute_force(spark, monkeypatch, support, most, held):
    monkeypatch.setattr(phrases, "HELD", held)
    rows = corpus(300)
    docs = spark.createDataFrame([(*r, 3) for r in rows], "lang string, text string, phrase int").repartition(7)
    found = collocations(docs, support, most)
    assert found.columns == COLUMNS
    assert sorted(tuple(r) for r in found.collect()) == brute_force(rows, support, most)


def test_an_empty_table_has_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_counts_beyond_64_bits_stay_exact(spark, monkeypatch):
    """Counts as of a very large corpus, where 2,000,000 times a count passes 64 bits."""
    a = 9 * 10 ** 12 + 1
    rows = [("aa", "", 0, 10 ** 16), ("aa", "x", 1, 2 * a - 1), ("aa", "y", 1, 3 * a), ("aa", "x y", 2, a)]
    monkeypatch.setattr(phrases, "phrase_counts", lambda docs, support: spark.createDataFrame(rows, "lang string, phrase string, size int, n long"))
    found = collocations(spark.createDataFrame([("aa", "")], "lang string, text string")).first()
    assert found.score == 2_000_000 * a // (5 * a - 1)
