"""The prefix trie against one built from all prefixes, on made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from salesmart.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def trie_of_all_prefixes(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, rows = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        ids = members[node]
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = (len(ids) - 1) * (len(node[-1][1]) if node else 0) + sum(saved[k] for k in children[node])
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        rows.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
            leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.fixture
def many_ranges(spark):
    # Small tables are otherwise read as one range.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_trie_matches_all_prefixes(spark, many_ranges):
    pick = random.Random(2)
    # Made-up chats: half of them are the same two turns, so that one path goes on over several ranges.
    conversations = {}
    for c in range(600):
        turns = [("user", "hi"), ("bot", "hello")] if c % 2 else []
        turns += [(pick.choice(["user", "bot", ""]), pick.choice(["", "é", "ok", "no"])) for _ in range(pick.choice([0, 0, 1, 3, 6]))]
        conversations[c] = turns
    conversations[600] = [("user", "hi")] * 300
    rows = [
        (c, i or None, role or None, text or None, "x")
        for c, turns in conversations.items() for i, (role, text) in enumerate(turns)
    ]
    pick.shuffle(rows)
    rows.append((None, 1, "user", "lost", "x"))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()
    want = trie_of_all_prefixes(conversations)
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_without_conversations_there_is_no_node(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
