"""The operators applied to whole tables: each function takes (spark, folder) and returns a DataFrame.

``folder`` holds one Parquet table per name. Long values come back as digests or counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import chat, decontamination, language, line_dedup, mixing, pseudonyms, quality, repeated_passages, similarity_join, warc
from paddock.llm.storage import stored, table
from paddock.llm.text import word_count
from paddock.session import work_folder


def formatted_chat(turns: DataFrame) -> DataFrame:
    """Formats conversations, then reads turns and learned text back from the formatted text."""
    done = chat.format_conversations(turns)
    turn = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    read = done.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                       chat.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", turn), ""), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    documents = table(spark, folder, "documents")
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return mixing.mix(sized, F.col("size")).select("row.doc_id", "size", "source_size", "target", "taken")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines before and after removing those that many documents share, with a digest of what stays."""
    return line_dedup.drop_shared_lines(table(spark, folder, "documents")).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether it lies within its group's limits."""
    measured = stored(quality.measured_documents(table(spark, folder, "documents"), "doc_id"), "quality-measures")
    return quality.judge(measured, quality.group_limits(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items found."""
    found = decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group each document belongs to: linked are those that share 90 % of their three-word shingles."""
    found = similarity_join.similar_documents(table(spark, folder, "documents"), n=3, percent=90)
    return found.select("doc_id", F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Texts with personal data replaced by pseudonyms, and how many values were replaced."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymised(documents, key="paddock")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model that never sees a third of them (``held_out``)."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit_language_model(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.predicted_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back in order of URL. Their ids stand for the time of capture."""
    archives = work_folder(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), F.timestamp_seconds(F.lit(1_700_000_000) + F.col("page_id")), archives)
    return warc.capture_index(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in passages of 400 bytes that occur elsewhere too, with a digest of what stays."""
    found = repeated_passages.without_repeated_passages(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
