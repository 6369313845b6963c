"""Groups spelling variants: words one inserted, deleted or replaced character apart.

Such an edit changes how often letters occur by little: the counts of two near words are at a squared
distance of two at most, and their lengths differ by one at most. Words are dealt into cells by their
length and how many letters of each of a few groups they have; near words lie in the same cell or in a
neighbouring one. A task holds a part of one cell and the words of the cells below it. The product
of their matrices of letter counts (a Gram matrix, block by block) gives all squared distances at
once, and only pairs at two or less are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.llm.text import ascii_lower

#: What words consist of, letter by letter: Java looks such a class up in a table, which is ten times faster than ranges.
WORD_LETTERS = "".join(map(chr, [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)]))
MIN_CHARS = 5
MIN_COUNT = 3
COLUMNS = 32
GROUPS = 6
#: Words of one cell that a task compares with all words of the neighbouring cells.
SLICE = 4096
TILE = 512, 4096
#: A number for each group of letters; a cell is known by their sum over the letters of a word.
GROUP_KEYS = np.array([pow(0x9E3779B97F4A7C15, k + 2, 1 << 64) for k in range(GROUPS)], np.uint64)
#: From a cell to itself, to those of words with one letter more, and to half of those with one letter replaced.
STEPS = np.array([0, *(int(k) for k in GROUP_KEYS), *((int(a) - int(b)) % (1 << 64) for i, a in enumerate(GROUP_KEYS) for b in GROUP_KEYS[:i])], np.uint64)

CELLS = "word string, n long, cell long, visits array<long>"
NEAR = "word string, n_near long, near_n long, near string"


def document_words(documents: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of letters in ``text``, A-Z in lower case; null texts have none."""
    words = F.explode(F.split(ascii_lower(F.col("text")), f"[^{WORD_LETTERS}]+"))
    return documents.select("doc_id", words.alias("word")).where("word <> ''")


def codes(words: list[str]) -> np.ndarray:
    """A row of code points for each word, filled up with zeros."""
    width = max(map(len, words), default=0) or 1
    return np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word with its cell and the cells where it is compared."""
    for batch in batches:
        letters = codes(batch["word"].to_pylist())
        cell = np.where(letters > 0, GROUP_KEYS[letters % GROUPS], np.uint64(0)).sum(axis=1, dtype=np.uint64)
        visits = (cell[:, None] + STEPS).view(np.int64)
        lists = pa.ListArray.from_arrays(np.arange(0, visits.size + 1, len(STEPS), dtype=np.int32), visits.ravel())
        yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(cell.view(np.int64)), lists], ["word", "n", "cell", "visits"])


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row of code points; some letters share a column."""
    rows, at = np.nonzero(letters)
    cells = rows * COLUMNS + letters[rows, at] % COLUMNS
    return np.bincount(cells, minlength=len(letters) * COLUMNS).reshape(-1, COLUMNS).astype(np.float32)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each row of ``b`` becomes that of ``a`` by one replaced or inserted character."""
    replaced = (a != b).sum(axis=1) == 1
    longer = (a > 0).sum(axis=1) - (b > 0).sum(axis=1)
    ahead = np.logical_and.accumulate(a[:, :-1] == b[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((a[:, 1:] == b[:, :-1])[:, ::-1], axis=1).sum(axis=1)
    return np.where(longer == 0, replaced, (longer == 1) & (ahead + behind >= a.shape[1] - 1))


def _pairs(letters: np.ndarray, own: np.ndarray, visiting: np.ndarray, home: np.ndarray) -> Iterator[np.ndarray]:
    """Near pairs between ``own`` and ``visiting`` rows; those of one cell (``home``) once."""
    counts = letter_counts(letters)
    norms = (counts**2).sum(axis=1)
    step = max(1, (1 << 22) // letters.shape[1])
    for a in (own[i:i + TILE[0]] for i in range(0, len(own), TILE[0])):
        for k in range(0, len(visiting), TILE[1]):
            b = visiting[k:k + TILE[1]]
            distance = norms[a][:, None] + norms[b] - 2 * (counts[a] @ counts[b].T)
            i, j = np.nonzero(distance <= 2)
            once = ~home[k:k + TILE[1]][j] | (a[i] < b[j])
            i, j = a[i[once]], b[j[once]]
            for at in range(0, len(i), step):
                near = one_edit_apart(letters[i[at:at + step]], letters[j[at:at + step]])
                yield np.stack([i[at:at + step][near], j[at:at + step][near]])


def _near_words(cell: pa.Table) -> pa.Table:
    """For each word with near words in this part of a cell: how many, and the most frequent one."""
    words, which = np.unique(np.array(cell["word"].to_pylist(), object), return_inverse=True)
    n = np.zeros(len(words), np.int64)
    n[which] = cell["n"].to_numpy()
    role = cell["role"].to_numpy()
    order = np.lexsort((np.arange(len(words)), -n))  # the most frequent first, equal ones by their letters
    place = np.argsort(order)[which]
    words, n = words[order], n[order]
    found = [np.zeros((2, 0), np.int64), *_pairs(codes(list(words)), place[role == 0], place[role > 0], role[role > 0] == 1)]
    one, other = np.concatenate(found, axis=1)
    one, other = np.concatenate([one, other]), np.concatenate([other, one])
    by_word = np.lexsort((other, one))
    one, other = one[by_word], other[by_word]
    at, first, count = np.unique(one, return_index=True, return_counts=True)
    best = other[first]
    return pa.table({"word": pa.array(words[at], pa.string()), "n_near": pa.array(count, pa.int64()),
                     "near_n": pa.array(n[best], pa.int64()), "near": pa.array(words[best], pa.string())})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n_near, near_n, near) for each word of ``vocabulary`` (word, n) that has near words.

    ``near`` is the most frequent of them, the smallest in order of code points if several are.
    Words must be distinct. Cells with many words are split; every near pair is found, in one task.
    """
    cells = stored(vocabulary.select("word", "n").mapInArrow(_cells, CELLS), "word-cells")
    parts = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / SLICE).cast("int").alias("parts"))
    own = cells.join(parts, "cell").select("cell", F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"), "word", "n", F.lit(0).alias("role"))
    visits = cells.select("word", "n", F.col("cell").alias("home"), F.explode("visits").alias("cell")).join(parts, "cell")
    role = F.when(F.col("cell") == F.col("home"), 1).otherwise(2)
    visiting = visits.select("cell", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "word", "n", role.alias("role"))
    found = own.unionByName(visiting).groupBy("cell", "part").applyInArrow(_near_words, NEAR)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("near_n"), F.col("best.word").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of (word, form), in steps that double in length."""
    links = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        following = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(links.join(following, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.isnotnull("further").alias("moved")), "word-roots")
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return links


def spelling_variants(words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for each frequent word of ``words``, a row per occurrence.

    Words have ``min_chars`` characters and ``min_count`` occurrences or more; nulls are none. ``form`` is
    the most frequent near word, if it is at least twice as frequent as the word itself; else null.
    ``root`` is where the forms of forms end, the word itself if it has no form. Other columns are ignored.
    """
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where((F.char_length("word") >= min_chars) & (F.col("n") >= min_count)), "vocabulary")
    near = vocabulary.join(near_words(vocabulary), "word", "left")
    usual = F.col("near_n") >= 2 * F.col("n")
    found = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                               F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")), "near-words")
    return found.join(_roots(found.where("form IS NOT NULL")), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
