"""The trie of conversations against plain dictionaries, over small rows made up here."""

from __future__ import annotations

import hashlib
import random

import pytest

from paddock.llm import conversation_trie as ct

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth int, key string"


def plain(conversations: list[tuple]) -> set[tuple]:
    members = {}
    rows = [(ct.NO_ID if c is None else c, [((t or (None, None))[0] or "", (t or (None, None))[1] or "") for t in turns or []]) for c, turns in conversations]
    for c, turns in rows:
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append((c, len(turns)))
    below = lambda node: [x for x in members if x[:len(node)] == node]
    leaf = lambda node: all(n == len(node) for _, n in members[node])
    saved = lambda node: (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
    return {(min(members[x])[0], len(x), min(members[x[:-1]])[0] if x else None, len(members[x]), sum(len(y) == len(x) + 1 for y in below(x)),
             sum(map(leaf, below(x))), sum(map(saved, below(x))), hashlib.sha256(",".join(str(c) for c, n in sorted(members[x]) if n == len(x)).encode()).hexdigest())
            for x in members}


@pytest.fixture(scope="module")
def conversations() -> list[tuple]:
    r = random.Random(3)
    turn = lambda: (r.choice(["user", "assistant", None]), r.choice(["hello there", "yes", "a b c", "", None]))  # made-up turns
    common = [turn() for _ in range(6)]
    rows = [(i, common[:r.randrange(7)] + [turn() for _ in range(r.choice([0, 0, 1, 3]))]) for i in range(250)]
    long = [("user", f"turn {i}") for i in range(60)]
    return rows + [(400, long), (401, long[:50]), (402, [*long[:50], ("user", "x")]), (7, common), (None, common), (500, None), (501, [None]), (502, [])] + [(600 + i, common) for i in range(50)]


@pytest.mark.parametrize("tasks", [1, 5, 40])
def test_equals_plain_dictionaries(spark, conversations, tasks):
    df = spark.createDataFrame([(c, t, 1, "x") for c, t in conversations], SCHEMA)
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        got = [tuple(r) for r in ct.conversation_trie(df).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = plain(conversations)
    assert len(got) == len(want) and set(got) == want


def test_no_conversations(spark):
    assert ct.conversation_trie(spark.createDataFrame([], SCHEMA)).isEmpty()
    assert [tuple(r)[:7] for r in ct.conversation_trie(spark.createDataFrame([(3, [], 0, "")], SCHEMA)).collect()] == [(3, 0, None, 1, 0, 1, 0)]
