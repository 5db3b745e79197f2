"""The prefix tree of small made-up conversations against a plain walk through all prefixes."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from orderlens.llm.prefix_trie import prefix_nodes

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, found in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(found) - 1) * words
            leaves[node[:depth]] += not children[node]
    rows = []
    for node, found in members.items():
        ends = ",".join(str(c) for c in sorted(found) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(found), len(node), parent, len(found), children[node], leaves[node], saved[node], digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("width", [2, 8])
def test_matches_brute_force(spark, width):
    pick = random.Random(3)
    rows = []
    for conv in range(60):
        rows += [(conv * 5000, turn, pick.choice(["user", None]), pick.choice(["a b", "a  c\n", None])) for turn in range(pick.randrange(1, 6))]
    rows += [(7, turn, "user", f"word {turn}") for turn in range(23)] + [(8, turn, "user", f"word {turn}") for turn in range(19)]
    rows += [(9, None, "user", "first"), (9, 0, "user", "twice"), (9, 0, "user", "twice"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame([(*row, 1) for row in rows], SCHEMA)
    known = spark.createDataFrame([(-4,), (7,), (7,), (None,)], "conv_id bigint")
    conversations = defaultdict(list, {-4: []})
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if conv is not None:
            conversations[conv].append((role or "", text or ""))
    got = [tuple(row) for row in prefix_nodes(turns, known, width).collect()]
    assert sorted(got, key=str) == brute_force(conversations)


def test_empty_table(spark):
    assert prefix_nodes(spark.createDataFrame([], SCHEMA)).count() == 0
