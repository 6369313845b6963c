"""Turns raw documents into a training mix.

The stages run in order, each over all that the one before it kept: quality rules, removal of shared
lines, one document of each group of near copies, removal of benchmark text, mixing of sources.
Every stage's result is a Parquet table that the next one reads.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import decontamination, line_dedup, mixing, quality, similarity_join
from paddock.llm.storage import stored, table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.good_documents(docs)


def shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that a later document repeats; those left without any text go."""
    found = line_dedup.drop_shared_lines(docs)
    columns = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    emptied = (F.col("n_dropped") > 0) & ~F.col("kept_text").rlike(r"[^\x20\x09-\x0D]")
    changed = lambda c: F.when(F.col("n_dropped") > 0, columns[c]).otherwise(F.col("row")[c]) if c in columns else F.col("row")[c]
    return found.where(~emptied).select(*(changed(c).alias(c) for c in docs.columns))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The last document of each group linked by 80 % equal five-word shingles.

    Shared lines stay in the last document that has them, so the two stages prefer the same one.
    """
    return similarity_join.one_of_each_group(docs, n=5, percent=80)


def benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return decontamination.decontaminate(docs, table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row for each time that a document is taken."""
    return mixing.mixed_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", quality_rules),
    ("line dedup", shared_lines),
    ("near copies", near_copies),
    ("benchmark decontamination", benchmark_text),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
