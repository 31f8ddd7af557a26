"""The conversation prefix trie against a plain dictionary of prefixes."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from skyrisk.llm.conversation_trie import prefix_trie, turn_keys

SCHEMA = "conv_id long, turn int, role string, text string, words string, depth int"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(conversations):
        turns = tuple(conversations[conv])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0) + sum(saved[c] for c in below)
    ends = {n: ",".join(str(c) for c in m if len(conversations[c]) == len(n)) for n, m in members.items()}
    return sorted(
        (m[0], len(n), members[n[:-1]][0] if n else -1, len(m), len(children[n]), leaves[n], saved[n], sha256(ends[n].encode()).hexdigest())
        for n, m in members.items()
    )


@pytest.mark.parametrize("seed", range(3))
def test_equals_brute_force(spark, seed):
    """Made-up turns of few words, so that openings are shared, copied, cut short and missing."""
    pick = random.Random(seed)
    turns = [("user", "a b"), ("user", ""), ("bot", "a b"), ("bot", "c")]
    conversations = {c: [pick.choice(turns) for _ in range(pick.choice([0, 1, 3, 4, 5, 9]))] for c in range(40)}
    conversations |= {c: conversations[7] for c in range(50, 80)} | {90: [("user", "x")] * 23, 91: [("user", "x")] * 21, 92: []}
    rows = [(c, None if i == 0 else i, r or None, t or None, "clash", 1) for c, found in conversations.items() for i, (r, t) in enumerate(found)]
    keys = turn_keys(spark.createDataFrame(rows, SCHEMA))
    exists = spark.createDataFrame([(c, None, None, 0) for c in conversations], keys.schema)
    got = sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie(keys.union(exists)).collect())
    assert got == brute_force(conversations)


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(turn_keys(nothing)).count() == 0
    unnamed = spark.createDataFrame([(None, 1, "user", "a", "", 0)], SCHEMA)
    assert prefix_trie(turn_keys(unnamed)).count() == 0
