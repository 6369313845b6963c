"""Exact Jaccard join on word n-grams: which documents are linked, directly or through others.

The range of 64-bit n-gram hashes is cut into segments, more of them than two linked sets can have
differences; so in some segment linked sets are equal, or differ by one n-gram. A document's
signatures are hashes of its segments and, where a cost estimate calls for it, of segments less one
n-gram. How many segments there are depends on the size band of the larger set.

Documents with equal sets are one class from the start. In each signature's group, every member is
compared with one, the pivot; most groups are connected then. Large groups whose pivots are connected
become one. What is left is compared exactly: all unconnected pairs in small groups, and in large groups
the pairs that share a difference from the group's centre. No group is ever expanded into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.components import connected_components
from paddock.llm.storage import stored

#: Signatures of more classes than this are left out where a document has enough others.
SMALL_GROUP = 8
#: Sets that several documents have are broadcast up to this number.
BROADCAST_CLASSES = 1_000_000
#: About so many sets are looked at for signatures that many sets have: those seen this often.
SAMPLED_SETS, SEEN_OFTEN = 20_000, 16
#: A large group's centre is taken from about so many of its members.
CENTRE_MEMBERS = 64
#: Bits that stand for a set's differences from the centre.
DIFFERENCE_BITS = 256
#: What a nearly empty segment costs, in signatures: it matches many unrelated documents.
COLLISION_COST = 20

_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


def shingle_hashes(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams, A-Z in lower case.

    Fewer words than ``n`` are one n-gram; no words, none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    many = len(words) - n + 1
    joined = hashes[:many] + np.uint64(n)
    for i in range(1, n):
        joined = joined * _M1 + hashes[i:i + many]
    return np.unique(_mixed(joined))


@lru_cache(maxsize=None)
def _band_starts(percent: int) -> np.ndarray:
    """Smallest set size of each band. Linked sets lie in the same band or in neighbouring ones."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 100 // percent + 1)
    return np.array(starts)


@lru_cache(maxsize=None)
def segment_layout(largest: int, percent: int) -> tuple[int, int, int] | None:
    """(segments, how many of them get one-deletion signatures, spare) for sets of up to ``largest``.

    A segment with plain signatures finds sets that agree in it; one with deletions, also sets that
    differ by one there. They count 1 and 2; linked sets have a match if the counts exceed their
    differences. ``spare`` is what the counts come to beyond that. None: linked sets are equal.
    """
    differences = (100 - percent) * 2 * largest // (100 + percent)
    if not differences:
        return None
    spare = 4 + differences // 3
    counts = differences + 1 + spare

    def cost(deletions: int) -> float:
        segments = counts - deletions
        each = largest / segments
        empty = math.exp(-each)
        return segments + deletions * each + COLLISION_COST * empty * (segments + deletions * each)

    deletions = min(range(0, counts // 2 + 1, max(1, counts // 16)), key=cost)
    return counts - deletions, deletions, spare


def signatures(hashes: np.ndarray, percent: int) -> tuple[np.ndarray, list[int]]:
    """The signatures of one set, and the spare counts of its two layouts, even and odd band.

    Lowest bit: the segment has deletions; next bit: odd band.
    """
    found, spares = [np.empty(0, np.uint64)], [0, 0]
    starts = _band_starts(percent)
    own = int(np.searchsorted(starts, len(hashes), "right")) - 1
    # The layout goes by the larger set's band: the next one's counts too if a linked set can lie there.
    reaches_next = len(hashes) * 100 // percent >= starts[own + 1]
    for band in ((own, own + 1) if reaches_next else (own,)) if len(hashes) else ():
        layout = segment_layout(int(starts[band + 1]) - 1, percent)
        if not layout:
            continue
        segments, deletions, spare = layout
        spares[band % 2] = spare // 4
        edges = np.array([(i << 64) // segments for i in range(segments)], np.uint64)
        at = np.append(np.searchsorted(hashes, edges), len(hashes))
        values = _mixed(hashes + _M1)
        upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        sums, sizes = upto[at[1:]] - upto[at[:-1]], np.diff(at)
        place = _mixed(np.arange(segments, dtype=np.uint64) + np.uint64(band << 40))
        with_deletions = np.arange(segments) < deletions
        bits = np.where(with_deletions, np.uint64(1), np.uint64(0)) | np.uint64(2 * (band % 2))
        sign = lambda sums, i: _mixed(sums ^ place[i]) & ~np.uint64(3) | bits[i]
        # Segments that are empty in both sets say little; most of the spare counts pay for leaving them out.
        empty = (sizes == 0) & ~with_deletions
        kept = np.flatnonzero(~empty) if empty.sum() <= spare - spare // 4 else np.arange(segments)
        found.append(sign(sums[kept], kept))
        if deletions:
            of = np.repeat(np.arange(deletions), sizes[:deletions])
            found.append(sign(sums[of] - values[:len(of)], of))
    return np.unique(np.concatenate(found)), spares


def presence_bits(hashes: np.ndarray) -> np.ndarray:
    """Which values the hashes have modulo a power of two that is at least twice their number, as bits."""
    words = 1 << max(0, math.ceil(math.log2(max(1, len(hashes)) / 32)))
    present = np.zeros(64 * words, bool)
    present[hashes & np.uint64(64 * words - 1)] = True
    return np.packbits(present, bitorder="little").view(np.uint64)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)))


def _rows(documents: DataFrame, schema: str, columns: Callable[[list[np.ndarray]], list[pa.Array]], n: int) -> DataFrame:
    """(doc_id, further columns) made from the n-gram hashes of each text, at most 256 texts at a time."""
    names = [x.split()[0] for x in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                sets = [shingle_hashes(t, n) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns(sets)], names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def signed_documents(documents: DataFrame, n: int, percent: int) -> DataFrame:
    """(doc_id, size, key1, key2, spare0, spare1, bits, signatures); equal keys mean equal sets."""

    def columns(sets):
        signed = [signatures(s, percent) for s in sets]
        total = lambda f: pa.array(np.array([f(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64))
        return [pa.array([len(s) for s in sets], pa.int64()), total(lambda s: s), total(lambda s: _mixed(s + _M3)),
                *(pa.array([spares[i] for _, spares in signed], pa.int32()) for i in (0, 1)),
                _lists([presence_bits(s) for s in sets]), _lists([s for s, _ in signed])]

    return _rows(documents, "doc_id long, size long, key1 long, key2 long, spare0 int, spare1 int, bits array<long>, signatures array<long>", columns, n)


def possibly_linked(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b, ...) whose presence bits don't rule a link out.

    Each bit that differs stands for another n-gram that only one of the two has. This settles most
    chance matches without moving their sets.
    """
    side = lambda x: signed.select(F.col("doc_id").alias(f"_{x}"), F.col("size").alias(f"size_{x}"), F.col("bits").alias(f"bits_{x}"))
    joined = pairs.join(side("a"), F.col("a") == F.col("_a")).join(side("b"), F.col("b") == F.col("_b"))
    # The longer of the two is folded to the length of the other.
    differing = F.expr("""aggregate(sequence(0, least(size(bits_a), size(bits_b)) - 1), 0, (n, i) -> n + bit_count(
        (bits_a[i] | if(size(bits_a) > size(bits_b), bits_a[i + size(bits_b)], 0L))
        ^ (bits_b[i] | if(size(bits_b) > size(bits_a), bits_b[i + size(bits_a)], 0L))))""")
    return joined.where(differing * (100 + percent) <= (100 - percent) * (F.col("size_a") + F.col("size_b"))).select(*pairs.columns)


def gram_sets(documents: DataFrame, ids: DataFrame, n: int) -> DataFrame:
    """(doc_id, grams) of the documents whose doc_id is in ``ids``, a column named _id."""
    texts = documents.select("doc_id", "text").join(stored(ids, "compared-ids"), F.col("doc_id") == F.col("_id"), "left_semi")
    return stored(_rows(texts, "doc_id long, grams array<long>", lambda sets: [_lists(sets)], n), "compared-sets")


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b, ...) with linked, size_b, and added and removed: what set a has beyond b, and lacks."""
    side = lambda x: sets.select(F.col("doc_id").alias(f"_{x}"), F.col("grams").alias(f"grams_{x}"))
    joined = pairs.join(side("a"), F.col("a") == F.col("_a")).join(side("b"), F.col("b") == F.col("_b"))
    added, removed = F.array_except("grams_a", "grams_b"), F.array_except("grams_b", "grams_a")
    both = F.size("grams_a") - F.size("added")
    return (joined.withColumns({"added": added, "removed": removed})
            .withColumn("linked", 100 * both >= percent * (F.size("grams_b") + F.size("added")))
            .select(*pairs.columns, "linked", F.size("grams_b").alias("size_b"), "added", "removed"))


def _about_centres(stars: DataFrame, percent: int) -> DataFrame:
    """(pivot, id, size, extra, lacking, excess): members of large groups by their differences from the group's centre.

    ``stars`` are compared pairs (a, the pivot b). The centre has the n-grams that more than half of
    some members have. All members are described from there, so which ones it was taken from decides
    how short the descriptions are, not which links are found. Two members are linked if their ``excess`` add up to
    no more than 2 * (100 + percent) for each difference that they share.
    """
    members = stars.select(F.col("b").alias("pivot"), F.col("a").alias("id"), (F.col("size_b") + F.size("added") - F.size("removed")).alias("size"), "added", "removed")
    none = F.array().cast("array<long>")
    pivots = stars.groupBy(F.col("b").alias("pivot")).agg(F.first("b").alias("id"), F.first("size_b").alias("size"), F.count(F.lit(1)).alias("others"))
    some = members.join(pivots.select("pivot", "others"), "pivot").where(F.pmod(F.xxhash64("id"), "others") < CENTRE_MEMBERS)
    changed = some.select("pivot", F.explode(F.concat(
        *(F.transform(c, lambda g: F.struct(F.lit(c).alias("change"), g.alias("gram"))) for c in ("added", "removed")))).alias("x"))
    usual = changed.groupBy("pivot", "x").count().join(some.groupBy("pivot").agg(F.count(F.lit(1)).alias("of")), "pivot").where("2 * count > of + 1")
    of = lambda c: F.collect_list(F.when(F.col("x.change") == c, F.col("x.gram"))).alias(f"usually_{c}")
    centres = usual.groupBy(F.col("pivot").alias("_pivot")).agg(of("added"), of("removed"))
    all_members = members.unionByName(pivots.select("pivot", "id", "size", none.alias("added"), none.alias("removed")))
    joined = all_members.join(centres, F.col("pivot") == F.col("_pivot"), "left").withColumns(
        {f"usually_{c}": F.coalesce(f"usually_{c}", none) for c in ("added", "removed")})
    beyond = lambda x, y: F.concat(F.array_except(x, f"usually_{x}"), F.array_except(f"usually_{y}", y))
    return joined.select("pivot", "id", "size", beyond("added", "removed").alias("extra"), beyond("removed", "added").alias("lacking")).withColumn(
        "excess", (100 + percent) * (F.size("extra") + F.size("lacking")) - (100 - percent) * F.col("size"))


def _with_nearest(members: DataFrame, percent: int) -> DataFrame:
    """``members`` with nearest, the member that is nearest to the centre, its excess, and whether they are linked."""
    nearest = members.groupBy(F.col("pivot").alias("_pivot")).agg(F.min(F.struct("excess", "id", "extra", "lacking")).alias("n"))
    shared = F.size(F.array_intersect("extra", "n.extra")) + F.size(F.array_intersect("lacking", "n.lacking"))
    return members.join(nearest, F.col("pivot") == F.col("_pivot")).select(
        *members.columns, F.col("n.id").alias("nearest"), F.col("n.excess").alias("least"),
        (F.col("excess") + F.col("n.excess") <= 2 * (100 + percent) * shared).alias("linked"))


def _open_pairs_of_large_groups(members: DataFrame, percent: int) -> DataFrame:
    """(a, b): pairs that may be linked, of which one at least isn't in the component of its group's nearest member.

    ``members`` come with their component, and whether that of the nearest member is another (apart).
    A set that is apart isn't linked to the nearest one, so it can only be linked to sets that share
    differences from the centre with it. All sets list their differences in one order, what the
    centre lacks first, which few others have; the first shared one is then near the start of both lists.
    Each list comes with a small table of bits, one set per difference: a bit that only one of two sets has
    is a difference that they don't share. Pairs left with too few, or of too different sizes, end in the join.
    """
    count = F.size("extra") + F.size("lacking")
    shared = lambda excess: F.ceil(excess / (2 * (100 + percent))).cast("int")
    # Linked sets differ by this many n-grams at most, so all others of a set's differences are shared.
    surplus = count - F.floor(F.col("size") * (100 - percent) / percent).cast("int")
    apart = F.greatest(F.lit(1), surplus, shared(F.col("excess") + F.col("least")))
    other = F.greatest(F.lit(1), surplus, shared(F.col("excess") + F.greatest("least", 1 - F.col("least"))))
    bits = lambda i: F.expr(f"""aggregate(concat(extra, lacking), 0L, (bits, gram) ->
        bits | if(pmod(gram, {DIFFERENCE_BITS}) div 64 = {i}, shiftleft(1L, int(pmod(gram, 64))), 0L))""")
    # What sits beside an explode is computed for each of its rows, so the tables of bits are made before.
    side = lambda x, least_shared: members.select(
        F.col("id").alias(f"id_{x}"), "pivot", "apart", F.col("component").alias(f"component_{x}"), F.col("excess").alias(f"excess_{x}"), count.alias(f"count_{x}"),
        F.col("size").alias(f"size_{x}"), *(bits(i).alias(f"bits{i}_{x}") for i in range(DIFFERENCE_BITS // 64)),
        F.slice(F.concat(F.array_sort("extra"), F.array_sort("lacking")), F.lit(1), F.greatest(F.lit(0), count - least_shared + 1)).alias("first")).select(
        "*", F.posexplode("first").alias(f"at_{x}", "gram")).drop("first")
    pairs = side("x", apart).where("apart").drop("apart").join(side("y", other).drop("apart"), ["pivot", "gram"])
    # The first difference that two sets share leaves room for enough others after it.
    near = F.col("excess_x") + F.col("excess_y") <= 2 * (100 + percent) * F.least(F.col("count_x") - F.col("at_x"), F.col("count_y") - F.col("at_y"))
    alone = lambda x, y: sum(F.bit_count(F.col(f"bits{i}_{x}").bitwiseAND(F.bitwise_not(f"bits{i}_{y}"))) for i in range(DIFFERENCE_BITS // 64))
    near &= F.col("excess_x") + F.col("excess_y") <= 2 * (100 + percent) * F.least(F.col("count_x") - alone("x", "y"), F.col("count_y") - alone("y", "x"))
    near &= 100 * F.least("size_x", "size_y") >= percent * F.greatest("size_x", "size_y")
    return (pairs.where("component_x <> component_y").where(near)
            .select(F.greatest("id_x", "id_y").alias("a"), F.least("id_x", "id_y").alias("b")).distinct())


def _frequent_signatures(sets: DataFrame, many: int) -> DataFrame:
    """(_signature): signatures that a large share of the ``many`` sets have.

    They come from a sample, which bounds their number. Which ones are found only decides how a
    group is brought together, not who its members are.
    """
    seen = sets.sample(min(1.0, SAMPLED_SETS / max(1, many)), seed=1).select(F.explode("signatures").alias("_signature"))
    return stored(seen.groupBy("_signature").count().where(F.col("count") >= SEEN_OFTEN).select("_signature"), "frequent-signatures")


def _signature_groups(entries: DataFrame, frequent: DataFrame) -> DataFrame:
    """(id, signature, large, pivot, spare) of all ``entries`` whose signature another set has too.

    The pivot is the set with the most copies, of those the smallest id. Signatures are most of what
    is ever moved, so they are moved once, by a window. Those in ``frequent`` would crowd a task:
    their members stay where they are, and only each task's totals are moved.
    """
    known = F.col("signature") == F.col("_signature")
    totals = {"members": F.count(F.lit(1)), "most": F.max(F.struct("copies", (-F.col("id")).alias("minus_id")))}
    group = Window.partitionBy("signature")
    rare = entries.join(F.broadcast(frequent), known, "left_anti").withColumns({k: v.over(group) for k, v in totals.items()})
    often = entries.join(F.broadcast(frequent), known, "left_semi")
    summed = often.groupBy(F.col("signature").alias("_signature")).agg(*(v.alias(k) for k, v in totals.items()))
    often = often.join(F.broadcast(summed), known).drop("_signature")
    return rare.unionByName(often).where("members > 1").select(
        "id", "signature", (F.col("members") > SMALL_GROUP).alias("large"), (-F.col("most.minus_id")).alias("pivot"), "spare")


def similar_documents(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, size, component): each document's number of distinct n-grams, and the smallest doc_id linked to it.

    Two documents are linked if their sets have ``percent`` % of their union in common, at least;
    links count through other documents too. A document without words is linked with nothing.
    Reads doc_id, which should be unique and not null, and text. Repeated rows give repeated rows;
    rows with a null doc_id come back as their own component, null.
    """
    signed = stored(signed_documents(documents, n, percent), "signed-documents")
    keys = ["size", "key1", "key2"]
    classes = signed.where("size > 0").groupBy(*(F.col(k).alias(f"_{k}") for k in keys)).agg(
        F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"))
    repeated = stored(classes.where("copies > 1"), "repeated-sets")
    equal = (F.col("size") == F.col("_size")) & (F.col("key1") == F.col("_key1")) & (F.col("key2") == F.col("_key2"))
    if repeated.count() <= BROADCAST_CLASSES:
        repeated = F.broadcast(repeated)
    odd = F.col("signature").bitwiseAND(F.lit(2)) > 0
    first = signed.where("size > 0").join(repeated, equal, "left").where("id IS NULL OR id = doc_id")
    entries = first.select(F.col("doc_id").alias("id"), F.coalesce("copies", F.lit(1)).alias("copies"), "spare0", "spare1",
                           F.explode("signatures").alias("signature")).select(
        "id", "copies", "signature", F.when(odd, F.col("spare1")).otherwise(F.col("spare0")).alias("spare"))
    members = stored(_signature_groups(entries, _frequent_signatures(first, signed.count())), "signature-groups")

    # Signatures of large groups aren't needed where a document has enough others.
    weight = F.col("signature").bitwiseAND(F.lit(1)) + 1
    needed = (members.where("large").groupBy(F.col("id").alias("_id"), odd.alias("_odd")).agg(F.sum(weight).alias("lost"), F.max("spare").alias("spare"))
              .where("lost > spare"))
    used = members.where("NOT large").unionByName(
        members.where("large").join(needed, (F.col("id") == F.col("_id")) & (odd == F.col("_odd")), "left_semi"))
    stars = stored(used.where("id <> pivot").groupBy(F.col("id").alias("a"), F.col("pivot").alias("b")).agg(F.bool_or("large").alias("large")), "pivot-pairs")
    # What large groups leave open is found by its difference from the pivot, so these pairs all stay.
    stars = stored(stars.where("large").unionByName(possibly_linked(stars.where("NOT large"), signed, percent)), "likely-pairs")
    sets = gram_sets(documents, stars.select(F.explode(F.array("a", "b")).alias("_id")).distinct(), n)
    stars = stored(compared(stars, sets, percent), "pivot-differences")
    found = stored(connected_components(stars.where("linked").select("a", "b")), "star-components")

    def placed(df: DataFrame, column: str) -> DataFrame:
        return df.join(found.select(F.col("id").alias("_id"), "component"), F.col(column) == F.col("_id"), "left").withColumn(
            "component", F.coalesce("component", column)).drop("_id")

    # Near copies meet in many groups. Those with connected pivots become one, so that a set is compared once and not once per
    # pivot. If all members are connected too, nothing is open.
    merged = placed(stars.where("large").select("a", "b"), "b").select(F.explode(F.array("a", "b")).alias("id"), F.col("component").alias("group")).distinct()
    merged = stored(placed(merged, "id"), "merged-groups")
    unsettled = merged.where("component <> group").select("group").distinct()
    merged = merged.join(unsettled, "group", "left_semi").where("id <> group").select(F.col("id").alias("a"), F.col("group").alias("b"))
    about = stored(compared(merged, sets, percent), "group-differences")
    large = stored(_with_nearest(stored(_about_centres(about, percent), "about-centres"), percent), "large-groups")
    links = about.where("linked").select("a", "b").unionByName(large.where("linked AND id <> nearest").select(F.col("id").alias("a"), F.col("nearest").alias("b")))
    found = stored(connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(links)), "group-components")

    small = stored(placed(members.where("NOT large AND id <> pivot"), "id").select("signature", "id", "component"), "small-groups")
    x, y = (small.select("signature", F.col("id").alias(i), F.col("component").alias(f"component_{i}")) for i in ("a", "b"))
    large = placed(placed(large.drop("linked"), "nearest").withColumnRenamed("component", "of_nearest"), "id").withColumn("apart", F.col("component") != F.col("of_nearest"))
    open_pairs = x.join(y, "signature").where("a > b AND component_a <> component_b").select("a", "b").unionByName(
        _open_pairs_of_large_groups(large, percent)).distinct()
    open_pairs = stored(possibly_linked(open_pairs, signed, percent), "open-pairs")
    more_sets = gram_sets(documents, open_pairs.select(F.explode(F.array("a", "b")).alias("_id")).distinct(), n)
    more = compared(open_pairs, more_sets, percent).where("linked").select("a", "b")
    components = stored(connected_components(found.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more)), "components").withColumnRenamed("id", "_id")

    return (signed.select("doc_id", *keys).join(repeated, equal, "left").withColumn("id", F.coalesce("id", "doc_id")).join(components, F.col("id") == F.col("_id"), "left")
            .select("doc_id", "size", F.coalesce("component", "id").alias("component")))


def one_of_each_group(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` that have the largest doc_id of their component, columns unchanged.

    Rows with one doc_id are one document: they stay or go together. Those with a null doc_id stay.
    """
    near = stored(similar_documents(documents, n, percent).where("doc_id <> component").select("doc_id", "component"), "near-copies")
    groups = near.groupBy("component").agg(F.max("doc_id").alias("kept"))
    # A component's smallest doc_id, its name, isn't among ``near``.
    members = near.select("doc_id").unionByName(groups.select(F.col("component").alias("doc_id")))
    dropped = stored(members.subtract(groups.select("kept")).withColumnRenamed("doc_id", "_id"), "dropped-copies")
    return documents.join(dropped, F.col("doc_id") == F.col("_id"), "left_anti")
