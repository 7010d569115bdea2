"""The tree of shared beginnings equals one built by listing every beginning."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from searchlens.llm import jobs, prefixes

COLUMNS = "conv_id long, place long, role string, text string, head string, words int"


def _conversations() -> dict[int, list[tuple]]:
    """Made-up chats that share beginnings, with copies, a very long one, odd texts and one without turns."""
    draw = random.Random(2)
    lines = ["hi", "how are\tyou", "", None, "good  morning to you", "ä ö\nü", "word " * 5000]
    chats = {i: [("user" if n % 2 else None, draw.choice(lines)) for n in range(draw.randrange(1, 6))] for i in range(80)}
    chats |= {i: chats[1] for i in range(100, 130)}
    chats |= {200: chats[1] + [("user", str(n)) for n in range(300)], 201: [], 202: []}
    return chats


def _table(spark, chats):
    rows = [(c, n, role, text, "x", 1) for c, turns in chats.items() for n, (role, text) in enumerate(turns)]
    rows += [(c, None, None, None, "x", 1) for c in chats] + [(None, 0, "user", "nobody's", "x", 1)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def _expected(chats) -> dict:
    whole = {c: tuple((role or "", text or "") for role, text in turns) for c, turns in chats.items()}
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in sorted(whole.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[b] for b in below) or 1
        saved[node] = sum(saved[b] for b in below) + (len(members[node]) - 1) * (len(node[-1][1].split()) if node else 0)
        if node:
            children[node[:-1]].append(node)
    return {
        (members[node][0], len(node)): (
            members[node[:-1]][0] if node else None,
            len(members[node]),
            len(children[node]),
            leaves[node],
            saved[node],
            sha256(",".join(str(c) for c in members[node] if len(whole[c]) == len(node)).encode()).hexdigest(),
        )
        for node in members
    }


@pytest.mark.parametrize("most", [10_000, 40])
def test_tree_equals_listing_all_beginnings(spark, monkeypatch, most):
    monkeypatch.setattr(prefixes, "CONTAINER_TURNS", most)
    chats = _conversations()
    rows = jobs.shared_beginnings(_table(spark, chats)).collect()
    assert len(rows) == len({tuple(r)[:2] for r in rows})
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == _expected(chats)


def test_no_conversations_have_no_tree(spark):
    assert jobs.shared_beginnings(_table(spark, {}).where("conv_id = 0")).count() == 0
