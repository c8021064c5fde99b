"""The trie of conversation beginnings against one built node by node."""

from __future__ import annotations

import hashlib
import random

import pytest

from acctpulse.llm import prefixes

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def odd_turns():
    """Made-up chats that share beginnings; some are copies and some very long."""
    draw = random.Random(2)
    rows = []
    for conv in range(150):
        length = draw.choice([1, 2, 3, 4, 8])
        rows += [(conv, turn, draw.choice(["user", None]), "hello" if turn < 2 else draw.choice(["a", "bé", ""])) for turn in range(length)]
    for conv in (500, 501, 502, 900):
        rows += [(conv, turn, "user", f"turn {turn if conv < 900 or turn < 3 else -turn}") for turn in range(1_100 if conv < 900 else 150)]
    rows += [(conv, turn, "user", "same") for conv in range(1_000, 1_120) for turn in range(3)]
    return [*rows, (3, None, "user", "first"), (3, None, "user", "before"), (4, 0, "x", None), (4, 0, "x", None)]


def expected(conversations):
    """Node by node, from lists of (role, text) by conversation."""
    nodes = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    found = {}
    for prefix in sorted(nodes, key=len, reverse=True):
        convs = nodes[prefix]
        children, leaves, saved = found.pop(("below", prefix), (0, 0, 0))
        leaves, saved = leaves or 1, saved + (len(convs) - 1) * (len(prefix[-1][1]) if prefix else 0)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(prefix))
        parent = None
        if prefix:
            parent = min(nodes[prefix[:-1]])
            c, l, s = found.get(("below", prefix[:-1]), (0, 0, 0))
            found["below", prefix[:-1]] = (c + 1, l + leaves, s + saved)
        found[prefix] = (min(convs), len(prefix), parent, len(convs), children, leaves, saved, hashlib.sha256(ends.encode()).hexdigest())
    return sorted(found.values(), key=lambda node: node[:2])


@pytest.mark.parametrize("most", [100, 100_000])
def test_every_node_is_found(spark, most):
    rows = odd_turns()
    chats = {}
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        chats.setdefault(conv, []).append((role or "", text or ""))
    chats[7_777] = []
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    ids = spark.createDataFrame([(conv,) for conv in [*chats, None]], "conv_id long")
    turns = prefixes.numbered_turns(table).cache()
    got = prefixes.trie_of_turns(turns, ids, most).select(COLUMNS).collect()
    assert sorted((tuple(row) for row in got), key=lambda node: node[:2]) == expected(chats)


def test_no_conversations_give_no_nodes(spark):
    table = spark.createDataFrame([(None, 1, "user", "made up")], "conv_id long, turn long, role string, text string")
    assert prefixes.prefix_trie(table).count() == 0
