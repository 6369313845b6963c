"""Quality rules whose limits adapt to each language and source.

Every document is measured once. The measures of each (language, source) go into a quantile sketch:
counts of documents by logarithmic bucket. Such sketches add up exactly, whatever the partitions, so
a large source is no bottleneck and reruns agree. A limit lies well outside the middle half of its
own group, after its language's sketch has been blended in with the weight of ``PRIOR`` documents;
that steadies small groups.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.storage import stored

MIN_WORDS = 50
#: Buckets are this ratio apart, so a quantile is right to within 5 %.
RATIO = 1.1
#: Measures below this are one bucket.
LEAST = 0.001
PRIOR = 50
#: A limit is this many times the spread of the middle half away from it. The spread counts as at
#: least SPREAD, so that a group of near-equal documents doesn't reject the first that differs.
REACH = 3.0

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Rates held against limits: the measure that is divided by the number of words, and the least spread.
RATES = {
    "word_length": ("word_chars", 1.0),
    "symbol_rate": ("n_symbols", 0.03),
    "dup_line_rate": ("n_dup_lines", 0.01),
    "repeat_rate": ("n_repeat_words", 0.1),
}
SYMBOLS = b"#*$%&|<>"


def measure_text(text: str | None) -> tuple[int, int, int, int, int]:
    """The MEASURES of one text. Words are runs of bytes other than ASCII white space.

    n_dup_lines counts lines with a word that equal an earlier line; n_repeat_words the words inside
    three-word windows that occur at least twice in the text, their first occurrence included.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    joined = b"".join(words)
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    seen: set[bytes] = set()
    n_dup_lines = 0
    for line in data.split(b"\n"):
        if line in seen:
            n_dup_lines += 1
        elif line.strip():
            seen.add(line)
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    n_repeat, upto = 0, 0
    if len(counts) < len(windows):
        for at, window in enumerate(windows):
            if counts[window] > 1:
                n_repeat += at + 3 - max(at, upto)
                upto = at + 3
    return len(words), len(joined.decode("utf-8", "surrogatepass")), n_symbols, n_dup_lines, n_repeat


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measures(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    schema = pa.struct([(name, pa.int64()) for name in MEASURES])
    for batch in texts:
        # One text at a time becomes a Python string, not the whole batch.
        yield pa.array((dict(zip(MEASURES, measure_text(t.as_py()))) for t in batch), schema, size=len(batch))


def _rate(name: str) -> Column:
    return F.when(F.col("n_words") > 0, F.col(RATES[name][0]) / F.col("n_words")).otherwise(0.0)


def base_failed() -> Column:
    """Too short, or mostly repetition: such a document is out whatever its group is like."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def sketches(measured: DataFrame) -> DataFrame:
    """(lang, source, rate, bucket, n): the quantile sketch of each rate in each group.

    Documents that fail the base rules don't count. Rows of several sketches, added up by bucket,
    are the sketch of all their documents.
    """
    bucket = lambda name: F.floor(F.log(F.greatest(_rate(name), F.lit(LEAST))) / math.log(RATIO)).cast("int")
    rates = F.array(*(F.struct(F.lit(name).alias("rate"), bucket(name).alias("bucket")) for name in RATES))
    return (measured.where(~base_failed()).select("lang", "source", F.explode(rates).alias("r"))
            .groupBy("lang", "source", "r.rate", "r.bucket").agg(F.count(F.lit(1)).cast("double").alias("n")))


def group_limits(measured: DataFrame) -> DataFrame:
    """(lang, source, limits): for each group a map from rate to the lowest and highest value that pass."""
    own = stored(sketches(measured), "quality-sketches")
    by_lang = own.groupBy("lang", "rate", "bucket").agg(F.sum("n").alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("lang", "rate"))
    prior = by_lang.select(F.col("lang").alias("_lang"), "rate", "bucket", (share * PRIOR).alias("n"))
    groups = own.select("lang", "source").distinct()
    blended = own.unionByName(groups.join(prior, F.col("lang").eqNullSafe(F.col("_lang"))).drop("_lang"))
    blended = blended.groupBy("lang", "source", "rate", "bucket").agg(F.sum("n").alias("n"))

    group = Window.partitionBy("lang", "source", "rate")
    reached = F.sum("n").over(group.orderBy("bucket")) / F.sum("n").over(group)
    value = F.when(F.col("bucket") <= math.floor(math.log(LEAST) / math.log(RATIO)), 0.0).otherwise(F.pow(F.lit(RATIO), F.col("bucket") + 0.5))
    at = lambda q: F.min(F.when(F.col("reached") >= q, F.col("value")))
    quartiles = blended.select("*", reached.alias("reached"), value.alias("value")).groupBy("lang", "source", "rate").agg(
        at(0.25).alias("q1"), at(0.75).alias("q3"))
    least = F.create_map(*(F.lit(x) for name, (_, spread) in RATES.items() for x in (name, spread)))
    away = REACH * F.greatest(F.col("q3") - F.col("q1"), least[F.col("rate")])
    return quartiles.groupBy("lang", "source").agg(F.map_from_entries(F.collect_list(F.struct(
        "rate", F.struct((F.col("q1") - away).alias("low"), (F.col("q3") + away).alias("high"))))).alias("limits"))


def judge(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``: whether all rates lie within the group's limits.

    Null languages and sources are groups of their own.
    """
    limits = limits.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "limits")
    within = F.lit(True)
    for name in RATES:
        limit = F.col("limits")[name]
        within = within & _rate(name).between(limit["low"], limit["high"])
    same_group = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return (measured.join(limits, same_group, "left").withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True))).drop("_lang", "_source", "limits"))


def measured_documents(documents: DataFrame, *columns: Column | str) -> DataFrame:
    """(lang, source, the MEASURES) and the given ``columns`` for every row of ``documents``; null texts have no words."""
    return documents.select("lang", "source", *columns, measures("text").alias("_m")).select("*", "_m.*").drop("_m")


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass, columns unchanged. Repeated rows are judged alike."""
    limits = stored(group_limits(measured_documents(documents)), "quality-limits")
    judged = judge(measured_documents(documents, F.struct("*").alias("row")), limits)
    return judged.where("kept").select(*(F.col("row")[c].alias(c) for c in documents.columns))
