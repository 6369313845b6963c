"""Repeated passages against a plain search, over small texts made up here."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from paddock.llm import repeated_passages as rp

SCHEMA = "doc_id long, text string, block int, ids string, kept int"


def plain(texts: list[bytes], length: int) -> list[tuple[int, list, bytes]]:
    """(bytes, spans, what is left) of each text, by counting every string of ``length`` bytes."""
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        edges = [i for i in range(len(t) + 1) if (i < len(t) and gone[i]) != (i > 0 and gone[i - 1])]
        out.append((len(t), list(zip(edges[::2], edges[1::2])), bytes(c for c, g in zip(t, gone) if not g)))
    return out


def letters(seed: int, n: int, alphabet: str = "abcdé ") -> str:
    r = random.Random(seed)
    return "".join(r.choice(alphabet) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    shared, other = letters(1, 330), letters(2, 700)
    made = [None, "", "short", shared, shared, shared[:-1], "x" * 450, "y" * 400, "y" * 399, letters(3, 30_000)]
    made += [letters(i, i % 90) + shared + letters(i + 100, 50) for i in range(10, 40)]
    made += [other[:i * 20] + "#" + other[i * 20:] for i in range(1, 30)]
    made += [letters(7, 250) + other[100:600] + letters(8, 9) + other[90:640] + shared[5:300]]
    return made + [made[-1]] * 3


@pytest.mark.parametrize("length", [400, 64, 14])
def test_equals_plain_search(spark, monkeypatch, texts, length):
    monkeypatch.setattr(rp, "BUCKET_ROWS", 10_000)
    rows = [(None if i % 9 == 4 else i, t, 1, "x", 2) for i, t in enumerate(texts)]
    got = rp.without_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(5), length).collect()
    want = plain([(t or "").encode() for t in texts], length)
    key = lambda r: (r[0] is None, r[0] or 0, r[2], r[3])
    assert sorted(((r.doc_id, r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in got), key=key) == sorted(
        ((row[0], *w) for row, w in zip(rows, want)), key=key)


def test_tables_without_repeats(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert rp.without_repeated_passages(df.limit(0)).isEmpty()
    assert sorted((r.doc_id, r.spans, bytes(r.kept)) for r in rp.without_repeated_passages(df).collect()) == [(1, [], b"a"), (2, [], b"")]


def test_covers_have_every_distance():
    for period, cover in rp.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_fingerprints_survive_packing():
    for values in ([0], [5, 2**64 - 1], [2**63, 2**63 + 1, 2**63 + 300], sorted({i**7 * 0x9E3779B97F4A7C15 % 2**64 for i in range(999)})):
        assert rp.unpacked(rp.packed(np.array(values, np.uint64))).tolist() == values
