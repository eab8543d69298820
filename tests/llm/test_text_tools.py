"""Tokens, shards and URL rules, against plain versions (all rows are made up for the tests)."""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken

from retailstar.llm.bpe import SPLIT_PATTERN, codec_of, encode_documents, merge
from retailstar.llm.queries import URL_RULES, rank_file
from retailstar.llm.sharding import balanced_shards, least_loaded
from retailstar.llm.url_rules import judge_urls

rng = random.Random(11)


@pytest.fixture(scope="module")
def codec():
    with open(rank_file(), "rb") as f:
        return codec_of(f.read())


@pytest.fixture(scope="module")
def library(codec):
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=codec.ranks, special_tokens={})


def test_very_long_pieces_merge_as_the_library_does(codec, library):
    for letters, size in (("a", 5000), ("ab", 3001), ("etaoin", 20000), ("éñ漢", 4000)):
        text = "".join(rng.choices(letters, k=size))
        assert merge(text.encode(), codec.ranks) == library.encode_ordinary(text)


def test_documents_encode_and_decode(spark, library):
    texts = ["I'll say <|endoftext|> 123", None, "", " \n\t  x", "漢字 🙂 naïve\u00a0\0", "".join(map(chr, range(32, 2000)))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    for r in encode_documents(docs, rank_file(os.environ["TOKENIZER_DIR"])).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()


@pytest.mark.parametrize("bundles", [65_536, 64])
def test_shards_hold_whole_groups_and_near_equal_bytes(spark, bundles):
    texts = [rng.choice("abc") * rng.randint(0, 400) for _ in range(900)] + [None, "", "é", "copy"] + ["copy"] * 300
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = balanced_shards(docs, 4, bundles).collect()
    assert len(rows) == len(texts)
    loads, slots, shard_of = {}, {}, {}
    for r in rows:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        assert shard_of.setdefault(text, r.shard) == r.shard
        loads[r.shard] = loads.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(loads.values()) - min(loads.values()) < 0.02 * sum(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert balanced_shards(docs.where("doc_id < 0"), 4).count() == 0


def test_least_loaded_takes_turns():
    assert least_loaded([9, 7, 6, 5, 3], 2) == [0, 1, 1, 0, 1]


def test_url_verdicts_match_every_rule(spark):
    hosts = ["example.org", "www.Example.org", "a.b.example.org", "notexample.org", "shop.com", "com", "org", "x.net", "example.org:80", ""]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?q=/es/", "/fr/a#x", "/de/b", "?/de/", "/a//b"]
    urls = [f"{s}{h}{p}" for s in ("http://", "HTTPS://", "") for h in hosts for p in paths] + [None, "://", "a://b://c/d", "http://com/fr/"] * 3
    rules = URL_RULES + [("example.org", "/en/1", "allow"), ("b.example.org", "/", "block"), (None, "/", "block")]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls)
    for r in found:
        rest = (urls[r.page_id] or "").partition("://")[2].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fit = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
               if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fit)[3:] if fit else (None, "allow")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *best), urls[r.page_id]
