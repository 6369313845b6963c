"""The trie of conversations that share their first turns, with totals for each subtree.

Conversations are dealt into ranges by their turns. A task turns its range into a matrix with the turns'
ids in columns, a few depths at a time, and sorts the rows. Where a row differs from the one above in
any column so far, a node starts; totals of each depth are sums between these places. Only nodes on the
paths of a range's first and last conversation can lie in other ranges too. They are few, and Spark
puts them together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.llm.text import word_count

#: Depths whose turns are in the matrix at a time.
WIDTH = 8
PAD = np.iinfo(np.int64).min
#: Stands for a null id: the smallest conversation.
NO_ID = -(2**63)
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODES = {"depth": pa.int64(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(),
         "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(), "parent": pa.binary(),
         "key": pa.binary(), "path": pa.int64(), "words": pa.int64(), "ends": pa.string(), "first_end": pa.int64()}
NODE_SCHEMA = """depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long,
    ends_sha256 string, parent binary, key binary, path long, words long, ends string, first_end long"""
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class Level:
    """The nodes of one depth, in order of their turns."""

    def __init__(self, parent, turn, conv, n, words, ended, ended_conv):
        self.parent, self.turn, self.conv, self.n, self.words = parent, turn, conv, n, words
        order = np.lexsort((ended_conv, ended))
        self.ended, self.ended_conv = ended[order], ended_conv[order]
        self.children, self.leaves, self.saved = (np.zeros(len(n), np.int64) for _ in range(3))
        self.keys = {}

    def ends(self, node: int) -> np.ndarray:
        """Ids of the conversations that end at a node, ascending."""
        return self.ended_conv[slice(*np.searchsorted(self.ended, (node, node + 1)))]


def levels(conv: np.ndarray, lengths: np.ndarray, turns: np.ndarray, words: np.ndarray) -> list[Level]:
    """The nodes of each depth; ``turns`` has two columns, and a row for each turn of each conversation."""
    starts = np.cumsum(lengths) - lengths
    rows, node = np.arange(len(conv)), np.zeros(len(conv), np.int64)
    over = lengths == 0
    found = [Level(np.zeros(1, np.int64), np.zeros((1, 2), np.int64), conv.min(keepdims=True), np.array([len(conv)]), np.zeros(1, np.int64), node[over], conv[over])]
    rows, node = rows[~over], node[~over]
    while len(rows):
        depth = len(found) - 1
        left = lengths[rows] - depth
        matrix = np.full((2 * min(WIDTH, int(left.max())), len(rows)), PAD)
        for column in range(len(matrix)):
            has = left > column // 2
            matrix[column, has] = turns[starts[rows[has]] + depth + column // 2, column % 2]
        order = np.lexsort((*matrix[::-1], node))
        rows, node, matrix = rows[order], node[order], matrix[:, order]
        change = np.ones(len(rows), bool)
        change[1:] = node[1:] != node[:-1]
        for column in range(0, len(matrix), 2):
            change[1:] |= (matrix[column:column + 2, 1:] != matrix[column:column + 2, :-1]).any(axis=0)
            depth += 1
            here = np.flatnonzero(lengths[rows] >= depth)
            first = np.flatnonzero(change[here])
            top = rows[here[first]]
            parent = node[here[first]]
            node[here] = np.cumsum(change[here]) - 1
            over = here[lengths[rows[here]] == depth]
            found.append(Level(parent, matrix[column:column + 2, here[first]].T, np.minimum.reduceat(conv[rows[here]], first),
                               np.add.reduceat(np.ones(len(here), np.int64), first), words[starts[top] + depth - 1], node[over], conv[rows[over]]))
        more = lengths[rows] > depth
        rows, node = rows[more], node[more]
    return found


def _edge_paths(found: list[Level]) -> tuple[list[int], list[int]]:
    """The nodes, from the root down, of the first and the last conversation in order of turns."""
    first, last = [0], [0]
    for level, below in zip(found, found[1:]):
        if len(level.ends(first[-1])):
            break
        first.append(int(np.searchsorted(below.parent, first[-1])))
    for below in found[1:]:
        at = int(np.searchsorted(below.parent, last[-1], "right")) - 1
        if at < 0 or below.parent[at] != last[-1]:
            break
        last.append(at)
    return first, last


def _joined(ids: np.ndarray) -> str:
    return ",".join(map(str, ids.tolist()))


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of conversations. Those that other ranges may have too come with a key."""
    parts = [(b["conv_id"].to_numpy(), b["words"].value_lengths().to_numpy(), b["turns"].flatten().to_numpy(), b["words"].flatten().to_numpy())
             for b in batches if b.num_rows]
    if not parts:
        return
    conv, lengths, turns, words = (np.concatenate(p) for p in zip(*parts))
    found = levels(conv, lengths.astype(np.int64), turns.reshape(-1, 2), words)
    paths = _edge_paths(found)
    for path in paths:
        digest = hashlib.blake2b(digest_size=16)
        for level, node in zip(found, path):
            digest.update(level.turn[node].tobytes())
            level.keys[node] = digest.digest()

    for level, below in zip(found[::-1], [None, *found[:0:-1]]):
        has_more = np.zeros(len(level.n), bool)
        own = ~np.isin(np.arange(len(level.n)), list(level.keys))
        if below:
            has_more[below.parent] = True
            inner = ~np.isin(np.arange(len(below.n)), list(below.keys))
            np.add.at(level.children, below.parent[inner], 1)
            np.add.at(level.leaves, below.parent, below.leaves)
            np.add.at(level.saved, below.parent, below.saved)
        level.leaves += own & ~has_more
        level.saved += own * (level.n - 1) * level.words

    shared = []
    for edge, path in enumerate(paths):
        for depth, node in enumerate(path):
            level, above = found[depth], found[depth - 1].keys[path[depth - 1]] if depth else None
            ends, new = level.ends(node), not (edge and depth < len(paths[0]) and paths[0][depth] == node)
            totals = [int(t[node]) * new for t in (level.n, level.children, level.leaves, level.saved)]
            shared.append((depth, level.conv[node], None, *totals, None, above, level.keys[node], TaskContext.get().partitionId() * 2 + edge,
                           level.words[node], _joined(ends) if new and len(ends) else None, ends[0] if new and len(ends) else None))
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*shared), NODES.values())], list(NODES))

    for depth, level in enumerate(found[1:], 1):
        above = found[depth - 1]
        own = np.flatnonzero(~np.isin(np.arange(len(level.n)), list(level.keys)))
        ends = np.full(len(level.n), NO_ENDS, object)
        for node in np.unique(level.ended):
            if node not in level.keys:
                ends[node] = hashlib.sha256(_joined(level.ends(node)).encode()).hexdigest()
        parent = level.parent[own]
        columns = {"depth": np.full(len(own), depth), "conv_id": level.conv[own], "parent_conv_id": above.conv[parent], "n_convs": level.n[own],
                   "n_children": level.children[own], "n_leaves": level.leaves[own], "saved_tokens": level.saved[own], "ends_sha256": ends[own],
                   "parent": [above.keys.get(x) for x in parent.tolist()]}
        yield pa.RecordBatch.from_arrays([pa.array(columns[n], t) if n in columns else pa.nulls(len(own), t) for n, t in NODES.items()], list(NODES))


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each node's ends, from pieces that arrive in order."""
    key, digest = None, None
    for batch in batches:
        for new, piece in zip(batch["key"].to_pylist(), batch["ends"].to_pylist()):
            if new != key:
                if key is not None:
                    yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})
                key, digest = new, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
    if key is not None:
        yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})


def _put_together(pieces: DataFrame) -> DataFrame:
    """Nodes that several ranges may have, with their totals over all ranges.

    Each of them belongs to one of the paths that it lies on. A node's total is then the sum, over its
    paths, of what belongs to the path from the node's depth on.
    """
    nodes = pieces.groupBy("key").agg(
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("words").alias("words"),
        F.min("path").alias("owner"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    down = Window.partitionBy("path").orderBy("depth")
    along = pieces.select("key", "path", "depth").join(nodes.drop("depth"), "key").select(
        "key", "path", "depth", (F.col("path") == F.col("owner")).cast("long").alias("own"), "n_children", "n_convs", "words")
    along = along.withColumn("next", F.coalesce(F.lead("own").over(down), F.lit(0)))
    followed = along.groupBy("key").agg(F.sum("next").alias("next_nodes"))
    up = Window.partitionBy("path").orderBy(F.desc("depth"))
    totals = along.join(followed, "key").withColumn("leaf", F.col("own") * (F.col("n_children") + F.col("next_nodes") == 0).cast("long"))
    totals = totals.select("key", "next_nodes", F.sum("leaf").over(up).alias("leaves"), F.sum(F.col("own") * (F.col("n_convs") - 1) * F.col("words")).over(up).alias("saved"))
    totals = totals.groupBy("key").agg(F.first("next_nodes").alias("next_nodes"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    ends = pieces.where("ends IS NOT NULL").select("key", "first_end", "ends").repartition("key").sortWithinPartitions("key", "first_end")
    digests = ends.select("key", "ends").mapInArrow(_digest_ends, "key binary, ends_sha256 string")
    return nodes.join(totals, "key").join(digests, "key", "left").select(
        "key", "parent", "conv_id", "depth", "n_convs", (F.col("n_children") + F.col("next_nodes")).alias("n_children"), (F.col("n_leaves") + F.col("leaves")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """A row for each distinct sequence of first turns in ``conversations`` (conv_id, turns).

    ``turns`` are structs of ``role`` and ``text``, in order; null turns, roles and texts are empty. A node
    is named by its smallest member, the conversations that start with its turns, and its ``depth``. The root, at
    depth 0, has all conversations, also those without turns. Columns are the members (``n_convs``), the
    nodes one turn longer (``n_children``), the nodes below without any (``n_leaves``, itself included), the
    words that are stored once instead of once per conversation from here on (``saved_tokens``), and
    a digest of the conversations that end here, ascending (``ends_sha256``). Rows with one conv_id are
    conversations of their own; a null conv_id counts as the smallest. Without rows there is no root.
    """
    role, text = (lambda t, c=c: F.coalesce(t[c], F.lit("")) for c in ("role", "text"))
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    ids = F.flatten(F.transform(turns, lambda t: F.array(F.xxhash64(role(t), text(t)), F.xxhash64(F.lit(1), text(t), role(t)))))
    rows = conversations.select(F.coalesce(F.col("conv_id").cast("long"), F.lit(NO_ID)).alias("conv_id"), ids.alias("turns"),
                                F.transform(turns, lambda t: word_count(text(t))).alias("words"))
    nodes = stored(rows.repartitionByRange("turns", "conv_id").mapInArrow(_range_nodes, NODE_SCHEMA), "trie-nodes")
    edges = stored(_put_together(nodes.where("key IS NOT NULL")), "trie-edges")
    parents = edges.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    inner = nodes.where("key IS NULL").unionByName(edges, allowMissingColumns=True)
    return inner.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id")).select(RESULT)
