"""Exact copies, near copies, repeated passages and benchmark leaks, against brute force.
All texts are made up for the tests."""

import glob
import itertools
import os
import random
import re
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from retailstar.llm import near_duplicates, tables
from retailstar.llm.decontamination import contamination, remove_contaminated
from retailstar.llm.exact_dedup import ContentStore, deduplicate_stream
from retailstar.llm.graph import components
from retailstar.llm.near_duplicates import keep_one_of_each, near_duplicate_components, spanning_links
from retailstar.llm.repeated_passages import repeated_passages
from retailstar.llm.shingles import shingle_set

rng = random.Random(5)
VOCABULARY = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 7))) for _ in range(400)]


def prose(words: int) -> list[str]:
    return rng.choices(VOCABULARY, k=words)


def table(spark, texts):
    """Documents with ids from 0, and extra columns whose names the operators use themselves."""
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, part int")


@pytest.fixture(scope="module")
def texts():
    base = prose(300)
    edited = []
    for cut in range(1, 9):  # ever more changed words
        other = list(base)
        for place in rng.sample(range(300), 3 * cut):
            other[place] = "changed"
        edited.append(" ".join(other))
    passage = prose(70)
    sharing = [" ".join(prose(n) + passage + prose(30)) for n in (0, 45, 200)]
    return [" ".join(base), *edited, *sharing, "One two", "one  TWO", "Éa b", "éa b", None, "", "  \n", " ".join(prose(3000)),
            "same " * 120, "same " * 121, " ".join(base), " ".join(base) + " more", *[" ".join(prose(n)) for n in (4, 5, 6, 49, 50, 51)]]


def words(text):
    return (text or "").encode().lower().split()


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 300])  # the small one splits clusters
def test_near_duplicates_match_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in map(words, texts)]
    root = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(table(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in range(len(texts))}
    kept = keep_one_of_each(table(spark, texts))
    assert kept.columns == ["doc_id", "text", "digest", "part"]
    assert {r.doc_id for r in kept.collect()} == set(root)


def test_common_tokens_are_counted_before_the_shuffle(spark):
    postings = spark.createDataFrame([(n, 1, t) for n in range(5) for t in (7, n)], "lead long, needed int, token long")
    found = near_duplicates.shared_postings(postings)
    assert sorted((r.lead, r.token, r.found_in) for r in found.collect()) == [(n, 7, 5) for n in range(5)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "Window" not in plan


def test_members_of_clusters_are_joined_by_shuffle(spark, texts):
    docs = table(spark, texts)
    features = tables.stored(tables.map_texts(
        docs, near_duplicates.describe, "doc_id long, n_shingles long, set_key binary, group_key binary, needed int, prefix array<long>"), "features")
    plan = near_duplicates.near_duplicate_links(docs, features)._jdf.queryExecution().optimizedPlan().toString()
    assert "InMemoryRelation" not in plan
    assert plan.count("strategy=broadcast") == 1  # the filter, whose size does not depend on the corpus


def test_large_clusters_are_split_where_texts_share_little(spark, monkeypatch):
    # Made-up texts: pairs of near copies, all of which hold the same passage.
    passage = [f"common{i}" for i in range(12)]
    texts = {2 * k + copy: " ".join([f"own{k}x{i}" for i in range(30)] + passage + ["end"] * copy) for k in range(20) for copy in range(2)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    members = spark.createDataFrame([(i, 40, 0, 1600) for i in texts], "doc_id long, weight long, cluster long, size long")
    found = near_duplicates.split_clusters(docs, members).collect()
    assert {(r.doc_id, r.cluster) for r in found} == {(i, i - i % 2) for i in texts}
    assert {r.size for r in found} == {80}


def test_filter_keeps_all_rows_with_a_key(spark, monkeypatch):
    monkeypatch.setattr(tables, "FILTER_BITS", 1 << 12)
    keys = spark.range(0, 3000, 10).select(F.col("id").alias("doc_id"))
    found = {r.doc_id for r in tables.likely_among(spark.range(3000).withColumnRenamed("id", "doc_id"), keys, "doc_id").collect()}
    assert set(range(0, 3000, 10)) <= found and len(found) < 900


def test_spanning_links_do_not_list_all_pairs():
    sets = [shingle_set(" ".join(["word%d" % i for i in range(200)] + [f"own{n}"])) for n in range(40)]
    assert len(spanning_links(list(range(40)), sets)) == 39


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 50), (61, 60)], "a long, b long")
    assert {r.node: r.root for r in components(edges).collect()} == {**{i: 1 for i in range(1, 41)}, 60: 60, 61: 60}


def test_repeated_passages_match_all_windows(spark, texts):
    places = {}
    for i, t in enumerate(texts):
        w = words(t)
        for k in range(len(w) - 49):
            places.setdefault(tuple(w[k:k + 50]), []).append((i, k))
    every, later = ({i: set() for i in range(len(texts))} for _ in range(2))
    for found in places.values():
        for n, (i, k) in enumerate(found):
            if len(found) > 1:
                every[i].update(range(k, k + 50))
                later[i].update(range(k, k + 50) if n else ())
    for r in repeated_passages(table(spark, texts)).collect():
        covered = [set(itertools.chain(*(range(s.start, s.end) for s in spans))) for spans in (r.repeats, r.later)]
        assert covered == [every[r.doc_id], later[r.doc_id]]
        assert (r.n_words, r.n_repeated, r.n_later) == (len(words(texts[r.doc_id])), *map(len, covered))


def test_benchmark_hits_match_all_windows(spark, texts):
    items = [" ".join(texts[9].split()[5:30]), "One, TWO!", None, "...", texts[9], " ".join(prose(40))]
    leaking = texts + ["before ONE-two after", "x " * 700 + " ".join(texts[9].split()[10:21]) + " y" * 300]
    cut = lambda t: re.findall(rb"[0-9a-z\x80-\xff]+", (t or "").encode().lower())
    found = {r.doc_id: r for r in contamination(table(spark, leaking), spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string")).collect()}
    for i, text in enumerate(leaking):
        w, hit, named = cut(text), set(), set()
        for n, item in enumerate(map(cut, items)):
            size = min(10, len(item))
            windows = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if size else set()
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit.update(range(k, k + size))
                    named.add(str(n))
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(w), len(hit), sorted(named))
    left = remove_contaminated(table(spark, leaking), spark.createDataFrame([(1, items[1])], "item_id long, text string"))
    assert {r.doc_id for r in left.collect()} == {i for i in range(len(leaking)) if b"one two" not in b" ".join(cut(leaking[i]))}


def expected_groups(texts):
    same = {}
    for i, t in enumerate(texts):
        same.setdefault(t or "", []).append(i)
    return {i: (max(g), len(g), i == max(g)) for g in same.values() for i in g}


@pytest.mark.parametrize("digest", [None, lambda text: F.encode(F.substring(text, 1, 1), "UTF-8")])
def test_exact_copies_across_batches(spark, texts, digest):
    """The second digest is weak on purpose: texts that clash must stay apart."""
    folder = tempfile.mkdtemp(prefix="docs-")
    docs = table(spark, texts).select("doc_id", "text")
    store = ContentStore(spark, tempfile.mkdtemp(prefix="state-"), **({"digest": digest} if digest else {}))
    for number in range(3):
        docs.where(F.col("doc_id") % 3 == number).coalesce(1).write.parquet(f"{folder}/{number}")
        batch = spark.read.parquet(f"{folder}/{number}").withColumn("file", F.input_file_name())
        store.add(batch, number)
        store.add(batch, number)  # tried again after a failure
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in store.decisions().collect()}
    assert found == expected_groups(texts)


def test_exact_copies_as_a_stream_that_restarts(spark, texts):
    source, state = tempfile.mkdtemp(prefix="docs-"), tempfile.mkdtemp(prefix="state-")
    docs = table(spark, texts)
    for number in range(2):
        docs.where(F.col("doc_id") % 2 == number).repartition(2).write.mode("append").parquet(source)
        store = deduplicate_stream(spark, source, state, files_per_batch=1)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in store.decisions().collect()} == expected_groups(texts)


def test_stream_takes_late_files_with_old_times(spark):
    source, state = tempfile.mkdtemp(prefix="docs-"), tempfile.mkdtemp(prefix="state-")
    for number in range(2):
        table(spark, ["a", "b"]).where(F.col("doc_id") == number).coalesce(1).write.parquet(f"{source}/part={number}")
        for name in glob.glob(f"{source}/part={number}/*.parquet"):
            os.utime(name, (time.time() - number * 30 * 86400,) * 2)
        store = deduplicate_stream(spark, f"{source}/*", state)
    assert {r.doc_id for r in store.decisions().collect()} == {0, 1}


def test_empty_tables(spark):
    none = table(spark, ["x"]).where("doc_id < 0")
    items = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicate_components(none).count() == repeated_passages(none).count() == contamination(none, items).count() == 0
    assert remove_contaminated(table(spark, ["x"]), items).count() == 1
