"""Spelling variants against a plain comparison of all words, over small rows made up here."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from paddock.llm import spelling


def edited_once(word: str, alphabet: set[str]) -> set[str]:
    cuts = range(len(word) + 1)
    return ({word[:i] + word[i + 1:] for i in cuts[:-1]} | {word[:i] + c + word[i:] for i in cuts for c in alphabet}
            | {word[:i] + c + word[i + 1:] for i in cuts[:-1] for c in alphabet}) - {word}


def plain(words: list[str | None]) -> dict:
    """word: (n, near words, form, its n, root)."""
    n = {w: c for w, c in Counter(words).items() if w and len(w) >= 5 and c >= 3}
    alphabet = set("".join(n))
    near = {w: [v for v in edited_once(w, alphabet) if v in n] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (n[w], len(near[w]), form.get(w), n.get(form.get(w)), root(w)) for w in n}


@pytest.fixture(scope="module")
def words() -> list[str | None]:
    r = random.Random(4)
    some = ["".join(r.choice("abcdéÉ") for _ in range(r.randint(4, 7))) for _ in range(500)]
    chain = ["stone"] * 40 + ["stones"] * 20 + ["stoness"] * 10 + ["stonesss"] * 5
    long = "x" * 3000
    return [*(w for w in some for _ in range(r.randint(2, 30))), *chain, *["straße", "œuvres", "oeuvres"] * 3, *[long, long + "y"] * 3, None, ""]


@pytest.mark.parametrize("part", [4096, 3])
def test_equals_plain_comparison(spark, monkeypatch, words, part):
    monkeypatch.setattr(spelling, "SLICE", part)
    monkeypatch.setattr(spelling, "TILE", (5, 7))
    df = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n int, root string").repartition(3)
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(df).collect()}
    assert got == plain(words) and got["stonesss"][4] == "stone"


def test_words_of_documents(spark):
    texts = [(1, "L'Été, OÙ? x1y\nÀÿ"), (2, None), (3, ""), (4, " 12 "), (1, "a")]
    got = spelling.document_words(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got)) == sorted([(1, w) for w in ("l", "Été", "oÙ", "x", "y", "Àÿ", "a")])


def test_no_words(spark):
    df = spark.createDataFrame([("single",)] * 3, "word string")
    assert spelling.spelling_variants(df.limit(0)).isEmpty()
    assert [tuple(r) for r in spelling.spelling_variants(df).collect()] == [("single", 3, 0, None, None, "single")]
