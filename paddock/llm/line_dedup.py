"""Removes lines that many documents share, keeping each in one document.

A line is known by a 128-bit hash of its key. Hashes are range-partitioned with a slice of the
documents, and sorted by document and position within; the first row of each document in that order
is an occurrence. Slices keep a line that a third of all documents hold from landing in one task;
their few totals per line are then added up. What comes out is not text but a bitmap per document,
64 lines to a word, with only the words that have a dropped line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.storage import stored
from paddock.llm.text import SPACES, ascii_lower, lines

MIN_CHARS = 20
MIN_DOCUMENTS = 3
#: Stands for a null id: the smallest document.
NO_ID = -(2**63)


def _id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID))


def shared_line_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(id, text_hash, dropped) for each text that loses lines; ``dropped`` maps word number to its bits.

    A line's key is the line without white space at its ends, A-Z in lower case. Keys of
    ``min_chars`` characters or more, in ``min_documents`` documents or more, lose all their lines
    but those of the largest doc_id. Rows with one doc_id are one document; rows without are the
    smallest document.
    """
    slices = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ascii_lower(F.btrim(F.col("line"), F.lit(SPACES)))
    found = documents.select(_id().alias("id"), F.xxhash64("text").alias("text_hash"), F.posexplode(lines(F.col("text"))).alias("at", "line"))
    found = found.where(F.char_length("line") >= min_chars).withColumn("key", key).where(F.char_length("key") >= min_chars)
    found = stored(found.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "id", "text_hash", "at"), "line-hashes")

    sliced = found.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices))).repartitionByRange("h1", "h2", "slice")
    stream = Window.partitionBy("h1", "h2", "slice").orderBy(F.desc("id"), "at")
    first = sliced.select("h1", "h2", "id", F.lag("id").over(stream).alias("before")).where("before IS NULL OR before <> id")
    shared = first.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_documents)
    dropped = found.join(stored(shared, "shared-lines"), ["h1", "h2"]).where("id <> keeper")

    words = dropped.groupBy("id", "text_hash", F.expr("at div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, at % 64)")).alias("bits"))
    return words.groupBy("id", "text_hash").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def drop_shared_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(row, kept_text, n_lines, n_dropped) for each row of ``documents``, itself in the struct ``row``.

    The lines that stay are joined by line feeds. Null and empty texts are one empty line.
    """
    bitmaps = stored(shared_line_bitmaps(documents, min_chars, min_documents), "line-bitmaps").select(
        F.col("id").alias("_id"), F.col("text_hash").alias("_hash"), "dropped")
    rows = documents.select(F.struct("*").alias("row"), _id().alias("id"), F.xxhash64("text").alias("text_hash"))
    joined = rows.join(bitmaps, (F.col("id") == F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    kept = F.expr("""filter(split(coalesce(row.text, ''), '\\n'), (line, i) ->
        coalesce(getbit(try_element_at(dropped, i div 64), i % 64), 0) = 0)""")
    n_dropped = F.aggregate(F.map_values("dropped"), F.lit(0), lambda n, bits: n + F.bit_count(bits))
    return joined.select(
        "row", F.when(F.col("dropped").isNull(), text).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
        (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(n_dropped, F.lit(0)).cast("long").alias("n_dropped"))
