"""Removes passages that occur more than once, whichever documents they are in.

A passage of ``length`` bytes is repeated if the suffixes that start with it tie for that many bytes.
Sorting every suffix of a corpus would take many times its size, so a difference cover comes first:
a few offsets in every period, such that any two positions have a common distance to the cover. Two
suffixes that tie for ``length`` bytes therefore pass a cover position at the same distance, from
where the remaining bytes are equal too. Cover positions are ranked once, by a fingerprint of these
bytes. Where no rank near a suffix is shared, its ties are settled without looking further.

The suffixes left are dealt into buckets by a fingerprint of their first ``length`` bytes, and each
task sorts one bucket at a time; neighbours that are equal are repeated. Blocks of text and buckets
exchange sorted fingerprints one way and a bit for each of them the other way.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored

LENGTH = 400
#: Perfect difference sets: every distance below the period is the difference of two members, modulo the period.
COVERS = {
    1: (0,),
    7: (0, 1, 3),
    31: (1, 5, 11, 24, 25, 27),
    183: (0, 1, 3, 16, 23, 28, 42, 76, 82, 86, 119, 137, 154, 175),
}
BLOCK_BYTES = 4 << 20
#: Fingerprints that one bucket holds if every suffix of the corpus were a candidate.
BUCKET_ROWS = 4 << 20
PIECE = 1 << 18
BASE = 0x9E3779B97F4A7C15

BLOCKS = "block long, ids array<long>, sizes array<long>, data binary"
BLOCK_TYPES = {"block": pa.int64(), "ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "data": pa.binary()}
DEALT = "bucket int, block long, fingerprints binary"
DEALT_TYPES = {"bucket": pa.int32(), "block": pa.int64(), "fingerprints": pa.binary()}
MARKS = "bucket int, block long, n long, shared binary, later binary"
KEPT = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
KEPT_TYPES = {"doc_id": pa.int64(), "n_bytes": pa.int64(),
              "spans": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), "kept": pa.binary()}


def cover_period(length: int) -> int:
    """The longest period whose cover leaves at least half of ``length`` bytes to compare."""
    return max(p for p in COVERS if 2 * p <= length + 1)


@functools.cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    both = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(n, factor, np.uint64)
        powers[0] = 1
        both.append(np.multiply.accumulate(powers))
    return both[0], both[1]


@functools.cache
def _letters() -> np.ndarray:
    """An odd number of 64 bits for each byte value."""
    return np.array([pow(BASE, 2 * i + 3, 1 << 64) ^ (pow(BASE, i + 700, 1 << 64) >> 31 << 1) for i in range(256)], np.uint64)


def fingerprints(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint of the ``length`` bytes from each of the ascending ``starts``."""
    found = np.empty(len(starts), np.uint64)
    up, down = _powers(PIECE + length)
    for a in range(0, len(data), PIECE):
        low, high = np.searchsorted(starts, (a, a + PIECE))
        if low < high:
            part = data[a:a + PIECE + length]
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_letters()[part] * up[:len(part)], out=sums[1:])
            at = starts[low:high] - a
            found[low:high] = (sums[at + length] - sums[at]) * down[at]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    return found


def packed(values: np.ndarray) -> bytes:
    """Distinct ascending numbers as differences, each in as few bytes as the largest of them needs."""
    steps = np.diff(values, prepend=np.uint64(0))
    first, steps = steps[:1], steps[1:]
    width = (int(steps.max()).bit_length() + 7) // 8 if len(steps) else 0
    return bytes([width]) + first.tobytes() + steps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that ``packed`` was given; at least one."""
    width, raw = data[0], np.frombuffer(data, np.uint8)[9:]
    values = np.zeros((len(raw) // width + 1 if width else 1, 8), np.uint8)
    values[0] = np.frombuffer(data, np.uint8, 8, 1)
    values[1:, :width] = raw.reshape(-1, width) if width else 0
    return np.cumsum(values.view(np.uint64).ravel(), dtype=np.uint64)


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents in blocks of about ``BLOCK_BYTES``; a longer text is a block of its own."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        text = pc.fill_null(batch["text"].cast(pa.large_binary()), b"")
        offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        data = memoryview(text.buffers()[2] or b"")
        at = 0
        while at < len(text):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
            raw = zstandard.compress(data[offsets[at]:offsets[end]], 3)
            yield _rows(BLOCK_TYPES, [(block, batch["doc_id"][at:end].to_pylist(), np.diff(offsets[at:end + 1]), raw)])
            block, at = block + 1, end


class Block:
    """The texts of one block, and what the buckets found out about its fingerprints."""

    def __init__(self, row: dict, length: int, bits: int):
        self.id, self.ids, self.length, self.bits = row["block"], row["ids"], length, bits
        self.sizes = np.array(row["sizes"], np.int64)
        self.ends = np.cumsum(self.sizes)
        self.starts = self.ends - self.sizes
        self.raw = zstandard.decompress(row["data"])
        self.data = np.frombuffer(self.raw, np.uint8)
        self.period = cover_period(length)

    def ranks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cover positions, long texts, and the fingerprints of both: of the bytes after a position, of whole texts."""
        tail = self.length - self.period + 1
        long = np.flatnonzero(self.sizes >= self.length)
        periods = np.arange(0, int(self.sizes.max(initial=0)) + 1, self.period)
        offsets = (periods[:, None] + np.array(COVERS[self.period])).ravel()
        fitting = np.searchsorted(offsets, self.sizes[long] - tail, "right")
        at = np.concatenate([np.zeros(0, np.int64), *(offsets[:n] + self.starts[i] for i, n in zip(long, fitting))])
        texts = [int.from_bytes(hashlib.blake2b(self.data[self.starts[i]:self.ends[i]], digest_size=8).digest(), "little") for i in long]
        return at, long, np.concatenate([fingerprints(self.data, at, tail), np.array(texts, np.uint64)])

    def candidates(self, marks: list | None) -> tuple[np.ndarray, np.ndarray]:
        """Starts of suffixes that may be repeated, and texts that other texts equal.

        Of equal texts, one stands for all: the others have no candidates.
        """
        at, long, ranks = self.ranks()
        shared, later = self.answers(ranks, marks)
        copied = long[shared[len(at):]]
        at = at[shared[:len(at)]]
        text = np.searchsorted(self.starts, at, "right") - 1
        own = ~np.isin(text, long[later[len(ranks) - len(long):]])
        at, text = at[own], text[own]
        low = np.maximum(np.maximum(at - self.period + 1, self.starts[text]), np.concatenate([[0], at[:-1] + 1])[:len(at)])
        count = np.maximum(np.minimum(at, self.ends[text] - self.length) - low + 1, 0)
        return np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum()), copied

    def dealt(self, prints: np.ndarray) -> Iterator[tuple[int, int, bytes]]:
        """Distinct fingerprints by bucket: (bucket, block, packed fingerprints)."""
        prints = np.unique(prints)
        cuts = np.searchsorted(prints, np.arange(1, 1 << self.bits, dtype=np.uint64) << np.uint64(64 - self.bits)) if self.bits else []
        return ((i, self.id, packed(part)) for i, part in enumerate(np.split(prints, cuts)) if len(part))

    def answers(self, prints: np.ndarray, marks: list | None) -> tuple[np.ndarray, np.ndarray]:
        """For each fingerprint whether it occurs again anywhere, and whether an equal one comes before it."""
        distinct, first, which, count = np.unique(prints, return_index=True, return_inverse=True, return_counts=True)
        answers = np.zeros((2, len(distinct)), bool)
        at = 0
        for mark in sorted(marks or [], key=lambda m: m["bucket"]):
            answers[:, at:at + mark["n"]] = [np.unpackbits(np.frombuffer(mark[name], np.uint8), count=mark["n"]) for name in ("shared", "later")]
            at += mark["n"]
        if at != len(distinct):
            raise RuntimeError(f"block {self.id}: {at} answers to {len(distinct)} fingerprints")
        return (answers[0] | (count > 1))[which], answers[1][which] | (first[which] != np.arange(len(prints)))

    def repeated(self, starts: np.ndarray, copied: np.ndarray) -> list[list[tuple[int, int]]]:
        """The spans of each text that repeated suffixes cover."""
        text = np.searchsorted(self.starts, starts, "right") - 1
        own = ~np.isin(text, copied)
        starts, text = starts[own], text[own]
        new = np.ones(len(starts) + 1, bool)
        new[1:-1] = (np.diff(starts) > self.length) | (np.diff(text) > 0)
        spans = [[] for _ in self.ids]
        for i, a, b in zip(text[new[:-1]], starts[new[:-1]], starts[new[1:]] + self.length):
            spans[i].append((int(a - self.starts[i]), int(b - self.starts[i])))
        for i in copied:
            spans[i] = [(0, int(self.sizes[i]))]
        return spans


def _each_block(batches: Iterator[pa.RecordBatch], length: int, bits: int) -> Iterator[tuple[Block, dict]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield Block(row, length, bits), row


def _rows(columns: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(columns.values())], list(columns))


def _sort_bucket(bucket: pa.Table) -> pa.Table:
    """Sorts the fingerprints of one bucket and marks those that have an equal neighbour."""
    runs = [unpacked(v.as_py()) for v in bucket["fingerprints"]]
    every = np.concatenate(runs)
    order = np.argsort(every, kind="stable")
    same = every[order[1:]] == every[order[:-1]]
    marks = np.zeros((2, len(every)), bool)
    marks[0, order[1:]] = marks[1, order[1:]] = same
    marks[0, order[:-1]] |= same
    cuts = np.cumsum([len(r) for r in runs])[:-1]
    shared, later = ([np.packbits(part).tobytes() for part in np.split(row, cuts)] for row in marks)
    return pa.table({"bucket": bucket["bucket"], "block": bucket["block"], "n": pa.array([len(r) for r in runs], pa.int64()),
                     "shared": pa.array(shared, pa.binary()), "later": pa.array(later, pa.binary())})


def _compared(dealt: DataFrame, name: str) -> DataFrame:
    """(block, marks) for each block, from the fingerprints that it dealt."""
    marks = stored(dealt.groupBy("bucket").applyInArrow(_sort_bucket, MARKS), name)
    return marks.groupBy("block").agg(F.collect_list(F.struct("bucket", "n", "shared", "later")).alias(name))


def without_repeated_passages(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for each row of ``documents`` (doc_id, text).

    Texts are UTF-8 bytes. ``spans`` are the maximal runs of bytes that lie in a string of ``length``
    bytes which also starts somewhere else, in the same text or another; ``kept`` is the text without
    them, which may cut a character. All occurrences go, the first too. Null texts are empty, and rows
    with equal or null ids are documents of their own. Other columns are ignored.
    """
    blocks = stored(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                    .mapInArrow(_pack_blocks, BLOCKS), "text-blocks")
    total = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    bits = (total // BUCKET_ROWS).bit_length()

    def ranks(batches):
        for block, _ in _each_block(batches, length, bits):
            yield _rows(DEALT_TYPES, list(block.dealt(block.ranks()[2])))

    def suffixes(batches):
        for block, row in _each_block(batches, length, bits):
            yield _rows(DEALT_TYPES, list(block.dealt(fingerprints(block.data, block.candidates(row["ranked"])[0], length))))

    def removed(batches):
        for block, row in _each_block(batches, length, bits):
            starts, copied = block.candidates(row["ranked"])
            again, _ = block.answers(fingerprints(block.data, starts, length), row["sorted"])
            rows = []
            for doc, start, size, spans in zip(block.ids, block.starts, block.sizes, block.repeated(starts[again], copied)):
                edges = [0, *(x for span in spans for x in span), int(size)]
                kept = b"".join(block.raw[start + a:start + b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc, int(size), [{"start": a, "end": b} for a, b in spans], kept))
            yield _rows(KEPT_TYPES, rows)

    ranked = _compared(blocks.mapInArrow(ranks, DEALT), "ranked")
    blocks = blocks.join(ranked, "block", "left")
    in_order = _compared(blocks.mapInArrow(suffixes, DEALT), "sorted")
    return blocks.join(in_order, "block", "left").mapInArrow(removed, KEPT)
