"""The conversation trie against one built from nested prefixes (all turns are made up for the tests)."""

import hashlib
import random

import pytest

from retailstar.llm.conversation_trie import conversation_trie, in_order, with_end_digests

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children = {node: [n for n in members if len(n) == len(node) + 1 and n[:-1] == node] for node in members}
    out = []
    for node, found in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in found if len(conversations[c]) == len(node))))
        out.append((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), len(children[node]),
                    sum(not children[n] for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def report(spark, conversations, extra=()):
    rows = [(c, i * 3 - 4, role, text, 5) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)] + list(extra)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = with_end_digests(conversation_trie(in_order(turns), ids))
    assert found.columns == COLUMNS
    return sorted((tuple(r) for r in found.collect()), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_trie_equals_brute_force(spark, seed):
    draw = random.Random(seed)
    turns = [("user", "é"), ("user", "hello"), ("assistant", "hello"), ("", ""), ("user", "long " * 50)]
    conversations = {c * 7 % 101: draw.choices(turns, k=draw.choice([0, 1, 2, 3, 5, 9])) for c in range(1, 60)}
    conversations |= {200 + c: conversations[7] for c in range(40)}  # copies
    conversations |= {300: turns[:1] * 45, 301: turns[:1] * 33 + turns[1:2], 299: turns[:1] * 45 + turns[:3]}
    assert report(spark, conversations, [(None, 1, "user", "of no conversation", 5)]) == brute_force(conversations)


def test_one_conversation_and_none(spark):
    assert report(spark, {4: []}) == brute_force({4: []})
    assert report(spark, {}) == []


def test_turns_without_number_come_first_and_repeats_count(spark):
    rows = [(1, 0, "b", "x"), (1, None, None, None), (1, 0, "a", "z"), (1, 0, "b", "x"), (1, 9000, "a", "end"), (1, -5000, "a", "start")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = [(r.depth, r.role, r.text) for r in in_order(turns).orderBy("depth").collect()]
    assert found == [(1, "", ""), (2, "a", "start"), (3, "a", "z"), (4, "b", "x"), (5, "b", "x"), (6, "a", "end")]
