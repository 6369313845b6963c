"""Mixes sources to target weights, in equal blocks of words.

Blocks go to sources by the Sainte-Lague method: the next block always goes to the source with the
highest quotient target / (2 * blocks so far + 1). The same method shares a source's blocks among
its shards, sets of documents of bounded size, so that no task ever holds a whole source. In each
shard the documents, in an order set by the seed, form one stream of words that is taken from the
start, and again from the start if the quota exceeds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.llm.text import word_count

BLOCK_WORDS = 8
SHARD_WORDS = 1_000_000
MAX_EPOCHS = 3
SEED = 17


def apportion(parties: DataFrame, within: list[str], party: str, share: str, seats: str) -> DataFrame:
    """Adds ``quota``: the ``seats`` of each group ``within``, dealt to its parties by highest quotients.

    ``share`` is what quotients divide, ``seats`` the group's total (the same on all its rows). Most
    seats follow from a divisor just above and just below the final one; only the few seats between
    these two bounds, about as many as parties, are ranked by quotient. Ties go to the lower
    ``party``. A group without positive shares gets none.
    """
    group = Window.partitionBy(*within)
    total, n = F.sum(share).over(group), F.count(F.lit(1)).over(group)
    bounds = parties.withColumns({"_total": total, "_n": n}).withColumns({
        # share / divisor, rounded: with these divisors too few seats and too many.
        "_sure": F.when((F.col(seats) > F.col("_n")) & (F.col("_total") > 0), F.floor(F.col(share) * (F.col(seats) - F.col("_n")) / F.col("_total") + 0.5)).otherwise(0).cast("long"),
        "_most": F.when(F.col("_total") > 0, F.ceil(F.col(share) * (F.col(seats) + F.col("_n")) / F.col("_total") + 0.5)).otherwise(0).cast("long")})
    open_seats = F.col(seats) - F.sum("_sure").over(group)
    contested = (bounds.withColumn("_open", open_seats)
                 .where((F.col("_most") > F.col("_sure")) & (F.col(share) > 0))
                 .select(*within, party, "_open", share, F.explode(F.sequence("_sure", F.col("_most") - 1)).alias("_seat")))
    quotient = F.col(share) / (2 * F.col("_seat") + 1)
    won = (contested.withColumn("_rank", F.row_number().over(group.orderBy(quotient.desc(), F.col(party), F.col("_seat"))))
           .where(F.col("_rank") <= F.col("_open")).groupBy(*within, party).agg(F.count(F.lit(1)).alias("_won")))
    keys = [*within, party]
    won = won.select(*(F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)), "_won")
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    return (bounds.join(won, same, "left").withColumn("quota", F.col("_sure") + F.coalesce("_won", F.lit(0)))
            .select(*parties.columns, "quota"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Sources in code-point order, null last, have the weights in turn. They share the total size by
    weight; a target stops at ``max_epochs`` times its source's size and the others share what is
    over. The sources that stop are those with the least size per weight, so one pass over them in
    that order, with running sums, finds the share per weight at which the rest is dealt out whole.
    """
    cycle = F.array(*map(F.lit, weights))
    position = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))
    everything = Window.partitionBy(F.lit(0))
    ordered = everything.orderBy(F.col("_most") / F.col("_weight"), F.col("source"))
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    weighed = (sizes.withColumn("_weight", F.get(cycle, (position - 1) % len(weights)).cast("double"))
               .withColumn("_most", F.col("source_size").cast("double") * max_epochs))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    shared = weighed.withColumn("_share", left / weight_left)
    # Shares rise while sources stop and fall afterwards: the highest that its own source can take.
    level = F.max(F.when(F.col("_share") * F.col("_weight") <= F.col("_most"), F.col("_share"))).over(everything)
    return shared.withColumn("_level", level).select(
        "source", "source_size", F.least(F.col("_level") * F.col("_weight"), F.col("_most")).alias("target"))


def mix(documents: DataFrame, size: Column, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = MAX_EPOCHS,
        seed: int = SEED, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """(row, size, source_size, target, taken) for each row of ``documents``, itself in the struct ``row``.

    ``size`` gives a row's words. ``taken`` is how many of them the mix takes, counting repeats: up
    to ``max_epochs`` times the size. The taken words of a source differ from its target by less
    than ``block_words``, save where rounding meets the limit of a few very small documents. Rows
    without a source are a source of their own, repeated rows are documents of their own, and
    documents without words are taken 0 times. The same table and seed give the same mix, however
    the rows are partitioned.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col("source"), F.col("doc_id").alias("id"), size.cast("long").alias("size"))
    sizes = stored(rows.groupBy("source", (F.abs(F.xxhash64("id") % 64)).alias("part")).agg(F.sum("size").alias("size"))
                   .groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = source_targets(sizes, weights, max_epochs)
    blocks = F.round(F.sum("source_size").over(Window.partitionBy(F.lit(0))) / block_words).cast("long")
    sources = apportion(targets.withColumns({"all": F.lit(0), "blocks": blocks}), ["all"], "source", "target", "blocks")
    sources = stored(sources.select(
        F.col("source").alias("of"), "source_size", "target", F.col("quota").alias("source_blocks"),
        F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1)).cast("long").alias("shards")), "source-quotas")

    placed = rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "shard", F.pmod(F.xxhash64(F.lit(seed), "id"), F.col("shards")))
    shards = placed.groupBy("of", "shard", "source_blocks").agg(F.sum("size").alias("shard_size"))
    quotas = stored(apportion(shards, ["of"], "shard", "shard_size", "source_blocks").select(
        F.col("of").alias("_of"), F.col("shard").alias("_shard"), "shard_size", (F.col("quota") * block_words).alias("words")), "shard-quotas")

    stream = Window.partitionBy("of", "shard").orderBy(F.xxhash64(F.lit(seed + 1), "id"), "id", "size")
    before = F.coalesce(F.sum("size").over(stream.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    epochs = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    rest = F.col("words") - epochs * F.col("shard_size")
    once_more = F.least(F.greatest(rest - before, F.lit(0)), F.col("size"))
    return placed.join(quotas, F.col("of").eqNullSafe(F.col("_of")) & (F.col("shard") == F.col("_shard"))).select(
        "row", "size", "source_size", "target",
        F.least(epochs * F.col("size") + once_more, F.col("size") * max_epochs).cast("long").alias("taken"))


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), seed: int = SEED) -> DataFrame:
    """The mix as rows: the columns of ``documents`` plus ``copy`` (from 1) and ``words``.

    A document taken more than once has a row for each time. Where the mix takes only a part of a
    document, the text ends after that many words. Columns of these names are replaced.
    """
    taken = mix(documents, word_count(F.col("text")), weights, seed=seed).where("taken > 0")
    copies = taken.select("row", "size", "taken", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))).alias("_copy"))
    words = F.least(F.col("size"), F.col("taken") - (F.col("_copy") - 1) * F.col("size"))
    pieces = F.regexp_extract_all("_text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.when(F.col("_words") < F.col("size"), F.array_join(F.slice(pieces, F.lit(1), F.col("_words").cast("int")), "")).otherwise(F.col("_text"))
    plain = [c for c in documents.columns if c not in ("text", "copy", "words")]
    return copies.withColumns({"_words": words, "_text": F.col("row.text")}).select(
        *(F.col("row")[c].alias(c) for c in plain), cut.alias("text"), F.col("_copy").alias("copy"), F.col("_words").alias("words"))
