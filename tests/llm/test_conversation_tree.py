"""The conversation tree against a plain walk over all beginnings of made-up conversations."""

import hashlib
import random
from collections import defaultdict

import pytest

from linkpulse.llm.conversation_tree import shared_beginnings

COLUMNS = "conv_id long, turn long, role string, text string"


def plain_tree(turns, conversations):
    """The same table from every beginning of every conversation."""
    of = {c: [] for c in conversations}
    for c, turn, role, text in turns:
        of.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(of):
        said = tuple(t[2:] for t in sorted(of[c]))
        for depth in range(len(said) + 1):
            members[said[:depth]].append(c)
        ends[said].append(c)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, of_node in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(of_node) - 1) * len(node[-1][1].encode().split()) if node else 0
    return sorted((m[0], len(n), members[n[:-1]][0] if n else None, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items())


def check(spark, turns, conversations):
    got = shared_beginnings(spark.createDataFrame(turns, COLUMNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    assert sorted(map(tuple, got.collect())) == plain_tree(turns, conversations)


@pytest.mark.parametrize("seed", range(3))
def test_tree_equals_plain_walk(spark, seed):
    draw = random.Random(seed)
    turns = [(c, t, draw.choice(["user", "assistant"]), draw.choice(["", "a b", "a  b c", "é"]))
             for c in range(0, 120, 2) for t in range(draw.randrange(7))]
    check(spark, turns, range(0, 130, 2))


def test_long_branches_off_a_long_conversation(spark):
    # Every tenth turn of conversation 0, another one leaves it; conversations 50 to 79 are copies.
    common = [(t, "user", f"turn {t}") for t in range(200)]
    turns = [(0, *t) for t in common]
    for c in range(1, 20):
        turns += [(c, *t) for t in common[:10 * c]] + [(c, 10 * c + k, "user", f"own {c} {k}") for k in range(c % 4)]
    turns += [(c, *t) for c in range(50, 80) for t in common[:5]]
    check(spark, turns, range(80))


def test_odd_turns(spark):
    # Null and repeated turns, null roles and texts, and a text of 50,000 words.
    turns = [(1, None, "user", "b"), (1, 0, "user", "c"), (1, None, None, "a"), (2, 3, None, None), (2, 3, None, None),
             (3, 1, "", ""), (4, 0, "user", "x " * 50_000), (5, 0, "user", "x " * 50_000), (-7, 2, "user", "c")]
    check(spark, turns, [9])
    check(spark, [], [])
