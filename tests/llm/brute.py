"""Plain Python versions of the operators, for comparison on small tables."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

SPACE = "\t\n\x0b\f\r "


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shared_lines(documents: list[tuple[int, str | None]]) -> dict:
    """doc_id: (n_lines, n_dropped, digest of the lines kept)."""
    holders = defaultdict(set)
    for doc, text in documents:
        for line in (text or "").split("\n"):
            key = lower(line.strip(SPACE))
            if len(key) >= 20:
                holders[key].add(doc)
    out = {}
    for doc, text in documents:
        lines = (text or "").split("\n")
        keys = [lower(x.strip(SPACE)) for x in lines]
        kept = [x for x, k in zip(lines, keys) if len(holders.get(k, ())) < 3 or doc == max(holders[k])]
        out[doc] = (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    return out


def passages(documents: list[tuple[int, str | None]], benchmark: list[tuple[object, str | None]], window: int = 10) -> dict:
    """doc_id: (n_words, n_hit, ids of the items found)."""
    words = lambda text: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text or ""))
    items = defaultdict(set)
    for item, text in benchmark:
        w = words(text)
        n = min(window, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            items[tuple(w[i:i + n])].add(str(item))
    lengths = {len(w) for w in items}
    out = {}
    for doc, text in documents:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (run := tuple(w[i:i + n])) in items:
                    hit.update(range(i, i + n))
                    found |= items[run]
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def shingles(text: str | None, n: int) -> set:
    words = re.findall("[^\x20\x09-\x0d]+", lower(text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(documents: list[tuple[int, str | None]], n: int = 3, percent: int = 90) -> dict:
    """doc_id: (shingles, smallest doc_id reachable by links)."""
    sets = {doc: shingles(text, n) for doc, text in documents}
    label = {doc: doc for doc in sets}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    by_shingle = defaultdict(list)
    for doc, own in sets.items():
        shared = defaultdict(int)
        for s in own:
            for other in by_shingle[s]:
                shared[other] += 1
            by_shingle[s].append(doc)
        for other, both in shared.items():
            if 100 * both >= percent * (len(own) + len(sets[other]) - both):
                a, b = sorted((root(doc), root(other)))
                label[b] = a
    return {doc: (len(own), root(doc)) for doc, own in sets.items()}


def measures(text: str | None) -> tuple:
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = (text or "").split("\n")
    dup = sum(line.strip(SPACE) != "" and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeated)
