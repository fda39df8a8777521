"""The prefix trie of conversations against brute force."""

import collections
import hashlib
import random

import pytest

from encore.llm import conversations


def _told(seed):
    """Made-up chats with shared openings, copies, null parts and a long one."""
    r = random.Random(seed)
    turn = lambda: (r.choice(["user", "bot", None]), r.choice(["", "hi", "héllo", "no 1", None]))
    rows = [(i, [turn() for _ in range(r.randint(0, 5))]) for i in range(150)]
    rows += [(i, [("user", "the same"), ("bot", "answer")]) for i in range(1000, 1150)]
    return [*rows, (-7, None), (200, [("user", "x")] * 400), (None, [("user", "no id")]), (201, [("us", "erx")])]


def _expected(rows):
    member, told = collections.defaultdict(list), {}
    for i, messages in rows:
        if i is not None:
            told[i] = tuple((role or "", text or "") for role, text in messages or [])
            for d in range(len(told[i]) + 1):
                member[told[i][:d]].append(i)
    below = collections.defaultdict(set)
    for node in member:
        if node:
            below[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(member, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in below[node]) or 1
        saved[node] = sum(saved[c] for c in below[node]) + (len(member[node]) - 1) * (len(node[-1][1]) if node else 0)
    ends = lambda node: ",".join(str(i) for i in sorted(i for i in member[node] if len(told[i]) == len(node)))
    return sorted(
        (min(m), len(n), min(member[n[:-1]]) if n else None, len(m), len(below[n]), leaves[n], saved[n], hashlib.sha256(ends(n).encode()).hexdigest())
        for n, m in member.items()
    )


@pytest.mark.parametrize("shard_turns", [40, 100_000])
def test_trie_equals_brute_force(spark, shard_turns):
    rows = _told(shard_turns)
    df = spark.createDataFrame(rows, "conv_id long, messages array<struct<role:string,text:string>>").selectExpr("*", "1 as shard", "2 as depth")
    got = conversations.prefix_trie(df, shard_turns=shard_turns).collect()
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted((tuple(r) for r in got), key=key) == sorted(_expected(rows), key=key)


def test_without_conversations_there_is_no_node(spark):
    df = spark.createDataFrame([], "conv_id int, messages array<struct<role:string,text:string>>")
    assert conversations.prefix_trie(df).count() == 0
