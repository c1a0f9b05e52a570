"""Repair and prefix trie of conversations against brute force; all turns are made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from orderlens.llm import chat_repair, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, n int, node string"
LEGAL = re.compile("(s?(ua)+)?")


def _best_by_trying_all(turns):
    """Cheapest edits among all ways to delete, keep, relabel and insert, by (cost, letters)."""
    found = {"": (0, "")}  # by the roles said so far
    longest = 2 * len(turns) + 2

    def inserted(states):
        states = dict(states)
        for roles in sorted(states, key=len):
            cost, letters = states[roles]
            for more in itertools.chain.from_iterable(itertools.product("ua", repeat=k) for k in (1, 2)):
                new = roles + "".join(more)
                if len(new) <= longest:
                    states[new] = min(states.get(new, (99, "")), (cost + 2 * len(more), letters + "I" * len(more)))
        return states

    for role, fault in turns:
        after = {}
        for roles, (cost, letters) in inserted(found).items():
            options = [(roles, 3, "D")]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                options += [(roles + role, extra, "K"), (roles + "u", 2 + extra, "R"), (roles + "a", 2 + extra, "R")]
            for new, step, letter in options:
                after[new] = min(after.get(new, (99, "")), (cost + step, letters + letter))
        found = after
    return min(best for roles, best in inserted(found).items() if LEGAL.fullmatch(roles))


def test_cheapest_edits_equal_a_search_of_all_edits():
    draw = random.Random(5)
    for _ in range(250):
        turns = [(draw.choice("suaaut"), draw.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(draw.randint(0, 5))]
        assert chat_repair.cheapest_edits(turns) == _best_by_trying_all(turns), turns


def test_a_very_long_conversation_is_repaired():
    turns = [("u" if k % 2 == 0 else "a", "") for k in range(20_000)]
    del turns[10_001]
    assert chat_repair.cheapest_edits(turns) == (2, "K" * 10_001 + "I" + "K" * 9_998)


def test_repair_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 2, "assistant", "No end"), (1, 2, "assistant", "No end"), (1, None, "system", "Be kind."),
        (2, 0, None, None), (2, 1, "user", " \t"),
        (4, 5, "assistant", "Yes!"),
        (None, 0, "user", "Lost?"), (None, 1, "assistant", "x" * 50_000 + "."),
    ]
    turns = spark.createDataFrame([(*r, 1, "n") for r in rows], SCHEMA).repartition(3)
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,), (4,), (None,)], "conv_id long")
    got = {r.conv_id: r for r in chat_repair.repair_chats(turns, ids).collect()}
    assert len(got) == 5
    names = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert tuple(got[1][n] for n in names) == (1, 0, 1, 1, 1, 4, "KKKD")
    assert [tuple(t) for t in got[1].repaired] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "No end")]
    assert tuple(got[2][n] for n in names) == (0, 2, 0, 0, 1, 6, "DD") and got[2].repaired == []
    assert tuple(got[3][n] for n in names) == (0, 0, 0, 0, 0, 0, "") and got[3].repaired == []
    assert tuple(got[4][n] for n in names) == (0, 0, 0, 0, 0, 2, "IK")
    assert [tuple(t) for t in got[4].repaired] == [("user", ""), ("assistant", "Yes!")]
    assert tuple(got[None][n] for n in names) == (0, 0, 0, 0, 0, 0, "KK")
    assert chat_repair.repair_chats(turns.limit(0)).count() == 0


def _trie_by_hand(talks):
    nodes = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:depth]), []).append(conv)
    result = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[: len(path)] == path]
        children = {p for p in below if len(p) == len(path) + 1}
        leaves = sum(not any(q[:-1] == p for q in nodes if q) for p in below)
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(members) if len(talks[c]) == len(path))
        parent = min(nodes[path[:-1]]) if path else None
        result.add((min(members), len(path), parent, len(members), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return result


@pytest.mark.parametrize("block", [3, 4096])
def test_trie_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(prefix_trie, "BLOCK_CONVERSATIONS", block)
    draw = random.Random(11)
    said = [("user", "a"), ("assistant", "bé"), ("user", "ab"), ("usera", "b"), ("", ""), ("user", "long " * 200)]
    talks = {c * 7 - 20: [draw.choice(said[:2] if draw.random() < 0.7 else said) for _ in range(draw.randint(0, 5))] for c in range(60)}
    talks[500] = talks[501] = [("user", "x" * 10_000)] * 30
    rows = [(c, k, role or None, text or None, 1, "n") for c, turns in talks.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "lost", 1, "n")], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in talks] * 2, "conv_id long")
    got = [tuple(r) for r in prefix_trie.prefix_trie(turns, ids).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256").collect()]
    want = _trie_by_hand(talks)
    assert len(got) == len(want) and set(got) == want
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0
