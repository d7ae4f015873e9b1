"""The prefix trie equals one that is built in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from cohortlens.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, words string"


def brute(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[child] for child in below) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[child] for child in below)
        ends = ",".join(str(conv) for conv in sorted(members[node]) if len(convs[conv]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        known = (min(members[node]), len(node), parent, len(members[node]), len(below), leaves[node], saved[node])
        rows.append((*known, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("shard_rows", [3, 200_000])
def test_tree_of_made_up_chats(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(prefix_trie, "SHARD_ROWS", shard_rows)
    pick = random.Random(2)
    turns = [("user", "hello there"), ("user", ""), ("assistant", "yes  and\tno"), ("", "hello there"), ("userhello", " there")]
    convs = {i: pick.choices(turns, weights=[6, 1, 2, 1, 1], k=pick.randint(1, 6)) for i in range(0, 400, 2)}
    convs |= {i: convs[0] for i in range(1001, 1300)}  # one chat again and again
    convs[5000] = [turns[0]] * 3000  # a very long one
    rows = [(c, at, role or None, text or None, "x", "y") for c, said in convs.items() for at, (role, text) in enumerate(said)]
    pick.shuffle(rows)
    convs |= {7: [], 8000: []}
    rows.append((None, 1, "user", "no conversation", "x", "y"))
    ids = spark.createDataFrame([(c, 1) for c in convs], "conv_id long, turn int")
    got = prefix_trie.count_prefixes(spark.createDataFrame(rows, SCHEMA), ids)
    assert sorted(map(tuple, got.collect()), key=str) == brute(convs)


def test_null_turns_come_first_and_repeated_rows_count(spark):
    rows = [(1, 2, "u", "b", "", ""), (1, None, "u", "a", "", ""), (1, 2, "u", "b", "", "")]
    got = prefix_trie.count_prefixes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got), key=str) == brute({1: [("u", "a"), ("u", "b"), ("u", "b")]})
    assert prefix_trie.count_prefixes(spark.createDataFrame([], SCHEMA)).count() == 0


def test_slots_are_perfect_and_checked():
    digests = np.unique(np.random.default_rng(1).integers(-(2**62), 2**62, (20_000, 2)), axis=0)
    table = prefix_trie.Slots(digests)
    slots = table.find(digests)
    assert sorted(slots.tolist()) == list(range(len(digests)))
    with pytest.raises(KeyError):
        table.find(digests + 1)
