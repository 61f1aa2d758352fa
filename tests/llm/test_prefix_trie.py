"""The prefix trie against one built turn by turn in memory."""

import hashlib
import random

import pytest

from meterline.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def chats(seed=3):
    """Made-up conversations with shared beginnings, repeated and missing turns, and odd values."""
    rng = random.Random(seed)
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 3, 9, 20]) if conv % 7 else 70):
            text = rng.choice(["ja", "né", None, ""]) if turn > 1 and rng.random() < 0.3 else f"turn {turn}"
            rows.append((conv, turn, "user" if turn % 2 else None, text, "clash"))
    rows += [rows[0], (3, None, None, None, None), (3, None, "user", "x", None), (3, 1, "user", "", None), (None, 1, "user", "lost", None)]
    return rng.sample(rows, len(rows))


def expected(rows, more=()):
    paths = {conv: [] for conv in more}
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            paths.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {conv: tuple(turn[2:] for turn in sorted(own)) for conv, own in paths.items()}
    members = {}
    for conv in sorted(paths):
        for depth in range(len(paths[conv]) + 1):
            members.setdefault(paths[conv][:depth], []).append(conv)
    leaves, saved, children = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, own in members.items():
        size = (len(own) - 1) * len(path[-1][1].encode()) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += size
    for path, own in members.items():
        ends = ",".join(str(conv) for conv in own if paths[conv] == path)
        parent = members[path[:-1]][0] if path else None
        yield own[0], len(path), parent, len(own), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()


@pytest.mark.parametrize("band", [2, 8])
def test_nodes_equal_those_built_in_memory(spark, band):
    rows = chats()
    empty = spark.createDataFrame([(100,), (101,), (5,)], "conv_id long")
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA), empty, band).collect()
    assert sorted(map(tuple, got), key=lambda row: row[:2]) == sorted(expected(rows, (100, 101, 5)), key=lambda row: row[:2])


def test_one_conversation_over_many_partitions(spark):
    rows = [(7, turn, "user", f"{turn % 3}", None) for turn in range(150)] + [(8, turn, "user", f"{turn % 3}", None) for turn in range(120)]
    got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows), key=lambda row: row[:2])


def test_no_turns(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
