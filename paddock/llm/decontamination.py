"""Benchmark decontamination: finds benchmark passages in training documents.

Every run of ``window`` consecutive benchmark words is a window; a shorter item is one by itself. The
hashes of all windows fill a table of bits, which is broadcast. Each document's windows are looked up
there, and only those that meet a set bit leave the scan, with their own words and not their document's.
A join on these words tells the true windows from chance matches.

The table of bits has a fixed size. A larger benchmark sets more bits, so that more windows go into the
join; nothing else changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored

WINDOW = 10
#: The table of bits has 2 ** BITS of them: 16 MB.
BITS = 27
#: Bits in each row of ``bitmap_construct_agg``.
ROW_BITS = 32_768
#: Bytes of text that are scanned at once; a longer text is scanned by itself.
SLICE_BYTES = 4 << 20
PIECE = 1 << 16
BASE = 0x9E3779B97F4A7C15
MODULUS = 1 << 64
SPACE = ord(" ")


def _powers(factor: int, n: int) -> np.ndarray:
    """``factor`` to the power of 0 to ``n`` - 1, modulo 2**64."""
    powers = np.full(n, factor, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


UP, DOWN = _powers(BASE, PIECE), _powers(pow(BASE, -1, MODULUS), PIECE)
#: An odd number of 64 bits for each byte.
NUMBERS = np.random.default_rng(1).integers(0, MODULUS, 256, np.uint64) | np.uint64(1)
#: Each byte in lower case; blanks for those that no word has.
FOLDED = np.array([b if b >= 0x80 or chr(b).isalnum() else SPACE for b in range(256)], np.uint8)
FOLDED[ord("A"):ord("Z") + 1] += SPACE


class Words:
    """The words of several texts in lower case, each followed by one blank."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        """``offsets`` are where the texts begin, and the end of the last; each text ends in a blank."""
        folded = FOLDED[data]
        inside = folded != SPACE
        after = ~inside
        after[1:] &= inside[:-1]
        after[:1] = False
        self.letters = folded[inside | after]
        ends = np.flatnonzero(after)
        self.upto = np.searchsorted(ends, offsets[1:])  # per text, the number of words up to its end
        self.counts = np.diff(self.upto, prepend=0)
        self.bounds = np.concatenate([[0], np.flatnonzero(self.letters == SPACE) + 1])

    def hashes(self) -> np.ndarray:
        """A hash of each word: differences of running sums, divided by the power that the word begins with."""
        sums, scale = np.empty(len(self.bounds), np.uint64), np.empty(len(self.bounds), np.uint64)
        total, up, down = 0, 1, 1
        for at in range(0, len(self.letters), PIECE):
            part = self.letters[at:at + PIECE]
            running = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(NUMBERS[part] * UP[:len(part)], out=running[1:])
            running = running * np.uint64(up) + np.uint64(total)
            here = slice(*np.searchsorted(self.bounds, (at, at + len(part))))
            sums[here], scale[here] = running[self.bounds[here] - at], DOWN[self.bounds[here] - at] * np.uint64(down)
            total, up, down = int(running[-1]), up * pow(BASE, PIECE, MODULUS) % MODULUS, down * pow(BASE, -PIECE, MODULUS) % MODULUS
        sums[-1] = total
        return _mixed(np.diff(sums) * scale[:-1])

    def windows(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length up to ``longest``, a hash of the window at each word and whether it ends within its text."""
        words = self.hashes()
        left = np.repeat(self.upto, self.counts) - np.arange(len(words))
        sums = np.zeros(len(words), np.uint64)
        for n in range(1, min(longest, len(words)) + 1):
            sums[:len(words) - n + 1] += words[n - 1:] * np.uint64(pow(BASE, n, MODULUS))
            yield n, sums, left >= n

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The text of each window, given by its first word and its number of words."""
        begin, end = self.bounds[starts], self.bounds[starts + lengths] - 1
        offsets = np.concatenate([[0], np.cumsum(end - begin)])
        letters = self.letters[np.repeat(begin - offsets[:-1], end - begin) + np.arange(offsets[-1])]
        return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())


def _mixed(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def _slots(sums: np.ndarray, bits: int) -> np.ndarray:
    """The bit of each window."""
    return (_mixed(sums.copy()) >> np.uint64(64 - bits)).astype(np.int64)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Words]]:
    text = batch["text"].cast(pa.large_binary())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(text):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(at, end - at), Words(data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at])
        at = end


def _benchmark_windows(batches: Iterator[pa.RecordBatch], window: int, bits: int) -> Iterator[pa.RecordBatch]:
    """All windows of each item."""
    for rows, words in (piece for batch in batches for piece in _slices(batch)):
        item = np.repeat(np.arange(len(words.counts)), words.counts)
        for n, sums, fits in words.windows(window):
            starts = np.flatnonzero(fits & (np.minimum(words.counts, window)[item] == n))
            for some in np.array_split(starts, len(starts) // PIECE + 1):
                yield pa.RecordBatch.from_arrays(
                    [rows["item"].take(pa.array(item[some])), words.joined(some, np.full(len(some), n)),
                     pa.array(np.full(len(some), n, np.int32)), pa.array(_slots(sums[some], bits))], ["item", "window", "length", "slot"])


def _candidates(batches: Iterator[pa.RecordBatch], lengths: list[int], table: Broadcast, bits: int) -> Iterator[pa.RecordBatch]:
    """A row with the number of words for each document, and one for each of its windows that meets a set bit."""
    names = ["doc_id", "text_hash", "n_words", "start", "length", "window"]
    filled = np.frombuffer(table.value, np.uint8)
    for rows, words in (piece for batch in batches for piece in _slices(batch)):
        n_rows = rows.num_rows
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"], rows["text_hash"], pa.array(words.counts.astype(np.int64)),
             pa.nulls(n_rows, pa.int64()), pa.nulls(n_rows, pa.int32()), pa.nulls(n_rows, pa.string())], names)
        document = np.repeat(np.arange(n_rows), words.counts)
        for n, sums, fits in words.windows(max(lengths, default=0)):
            if n not in lengths:
                continue
            slots = _slots(sums, bits)
            starts = np.flatnonzero(fits & (filled[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool))
            for some in np.array_split(starts, len(starts) // PIECE + 1):
                of = document[some]
                within = some - (words.upto - words.counts)[of]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].take(pa.array(of)), rows["text_hash"].take(pa.array(of)), pa.nulls(len(some), pa.int64()),
                     pa.array(within), pa.array(np.full(len(some), n, np.int32)), words.joined(some, np.full(len(some), n))], names)


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, bits: int = BITS) -> DataFrame:
    """One row per distinct (doc_id, text) of ``documents``: what of the benchmark its text holds.

    Columns: doc_id, text_hash, n_words, n_hit (words inside any occurrence of a window), passages
    (sorted structs of start and end, in words), items (sorted ids of the items found). Only
    ``doc_id`` and ``text`` are read, of the benchmark ``item_id`` and ``text``. Null and empty texts
    have no words and no hits; repeated rows give one row; a null doc_id is kept. ``bits``, 15 or more,
    sets the size of the broadcast table and changes only the amount of work.
    """
    spark = documents.sparkSession
    ended = F.concat(F.coalesce("text", F.lit("")), F.lit(" ")).alias("text")
    windows = stored(benchmark.select(F.col("item_id").cast("string").alias("item"), ended).mapInArrow(
        partial(_benchmark_windows, window=window, bits=bits), "item string, window string, length int, slot long"), "benchmark-windows")
    table, lengths = bytearray(2 ** bits // 8), set()
    slots = windows.groupBy(F.floor(F.col("slot") / ROW_BITS).alias("row")).agg(
        F.bitmap_construct_agg(F.col("slot") % ROW_BITS).alias("bits"), F.collect_set("length").alias("lengths"))
    for row in slots.toLocalIterator():
        table[row["row"] * ROW_BITS // 8:(row["row"] + 1) * ROW_BITS // 8] = row["bits"]
        lengths |= set(row["lengths"])
    kind = documents.schema["doc_id"].dataType.simpleString()
    scanned = stored(documents.select("doc_id", F.xxhash64("text").alias("text_hash"), ended).mapInArrow(
        partial(_candidates, lengths=sorted(lengths), table=spark.sparkContext.broadcast(bytes(table)), bits=bits),
        f"doc_id {kind}, text_hash long, n_words long, start long, length int, window string"), "window-candidates")

    known = windows.groupBy("window").agg(F.collect_set("item").alias("items"))
    hit = F.struct(F.col("start"), (F.col("start") + F.col("length")).alias("end")).alias("hit")
    found = scanned.where("window IS NOT NULL").join(known, "window").select("doc_id", "text_hash", hit, "items")
    counted = scanned.where("window IS NULL").select("doc_id", "text_hash", "n_words")
    by_document = counted.unionByName(found, allowMissingColumns=True).groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.collect_set("hit")).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    # Occurrences in order of their start; each adds the words past the furthest end so far.
    covered = F.expr("""aggregate(hits, struct(0L AS n, 0L AS upto), (c, h) ->
        struct(c.n + greatest(h.end - greatest(h.start, c.upto), 0L) AS n, greatest(c.upto, h.end) AS upto)).n""")
    return by_document.select("doc_id", "text_hash", "n_words", covered.alias("n_hit"), F.col("hits").alias("passages"), "items")


def decontaminate(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``documents`` whose text holds no benchmark window, columns unchanged.

    Repeated rows share one verdict; rows with null text stay.
    """
    found = find_passages(documents, benchmark, window).where("n_hit > 0")
    bad = stored(found.select(F.col("doc_id").alias("_bad_id"), F.col("text_hash").alias("_bad_hash")), "contaminated")
    return documents.join(
        bad, documents["doc_id"].eqNullSafe(F.col("_bad_id")) & (F.xxhash64(documents["text"]) == F.col("_bad_hash")), "left_anti")
