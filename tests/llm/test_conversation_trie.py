"""The trie against one built in plain Python. All turns are made up for the test."""

import hashlib
import random

import pytest

from basketflow.llm import conversation_trie
from basketflow.llm.conversation_trie import ordered_turns, prefix_trie, subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, depth string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(rows, members=()):
    chats = {m: [] for m in members}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    chats = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in chats.items()}
    passing = {}
    for conv, turns in chats.items():
        for d in range(len(turns) + 1):
            passing.setdefault(turns[:d], []).append(conv)
    result = []
    for node, convs in passing.items():
        below = [n for n in passing if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        inner = {n[:-1] for n in below if n}
        ends = sorted(c for c in convs if chats[c] == node)
        result.append((
            min(convs), len(node), min(passing[node[:-1]]) if node else None, len(convs), len(children),
            sum(n not in inner for n in below), sum((len(passing[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest(),
        ))
    return sorted(result, key=str)


def chats(seed):
    rng = random.Random(seed)
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 3, 9])):
            rows.append((conv, turn, rng.choice(["user", None]), rng.choice(["hi", "", None, "hé 🙂"]) if turn < 4 else "go on", ""))
    rows += [(7, None, "user", "before all", ""), (7, 0, "user", "tie", ""), (7, 0, "user", "tie", ""), (None, 1, "user", "x", "")]
    return rows


@pytest.mark.parametrize("spread, slice_", [(1000, 1000), (3, 4)])
def test_equals_a_plain_trie(spark, monkeypatch, spread, slice_):
    # Small components, so that a small trie needs several rounds.
    monkeypatch.setattr(conversation_trie, "SPREAD", spread)
    monkeypatch.setattr(conversation_trie, "SLICE", slice_)
    rows = chats(spread)
    turns = ordered_turns(spark.createDataFrame(rows, SCHEMA).repartition(4))
    members = spark.createDataFrame([(c,) for c in range(62)], "conv_id long")  # the last two have no turns
    found = prefix_trie(turns, members).select(COLUMNS).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows, range(62))


def test_one_and_no_conversations(spark):
    turns = spark.createDataFrame([(5, None, None, None, "")], SCHEMA)
    assert sorted(map(tuple, prefix_trie(ordered_turns(turns)).collect()), key=str) == expected([(5, None, None, None, "")])
    assert prefix_trie(ordered_turns(turns.where("conv_id < 0"))).count() == 0


def test_subtree_totals_of_random_trees():
    rng = random.Random(1)
    for n in [1, 2, 3, 50, 200]:
        for reach in (1, 3, n):
            parents = [-1] + [rng.randrange(max(0, i - reach), i) for i in range(1, n)]
            values = [rng.randrange(10) for _ in parents]
            sums = values[:]
            for node in range(n - 1, 0, -1):
                sums[parents[node]] += sums[node]
            assert subtree_totals(parents, [values, [1] * n])[0] == sums
