r"""Formats conversations as training text, and reads them back.

A turn is ``<|start|>role<|message|>text<|end|>``; a turn of the same role as the one before it
joins that one's block after ``<|next|>``. Control strings begin with ``<|``. Inside roles and texts
that pair never stays together: ``<`` and ``|`` get a backslash between them, one more if there are
some already, so that taking one out gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MESSAGE, NEXT, END = "<|start|>", "<|message|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    """The text without any control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, formatted, loss_spans) from the columns conv_id, turn, role, text; other columns are ignored.

    Turns are in order of ``turn``, then role, then text, nulls first; repeated rows stay repeated.
    Null roles and texts are empty. ``loss_spans`` are (start, length), in characters from 0, of the
    texts of ``learned_role``: what a model is trained to write. Rows without conv_id form one
    conversation.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    collected = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        F.col("turn"), role.alias("role"), text.alias("text")))).alias("turns"))

    def piece(turn: Column, i: Column) -> Column:
        goes_on = F.coalesce(F.get("turns", i - 1)["role"] == turn["role"], F.lit(False)) & (i > 0)
        opened = F.concat(F.when(i > 0, F.lit(END)).otherwise(""), F.lit(START), escape(turn["role"]), F.lit(MESSAGE))
        return F.struct(F.when(goes_on, F.lit(NEXT)).otherwise(opened).alias("head"), escape(turn["text"]).alias("body"),
                        (turn["role"] == learned_role).alias("learned"))

    pieces = collected.select("conv_id", F.transform("turns", piece).alias("pieces"))
    spans = F.expr("""aggregate(pieces, struct(0 AS at, cast(array() AS array<struct<start: int, length: int>>) AS spans), (done, p) -> struct(
        done.at + length(p.head) + length(p.body) AS at,
        if(p.learned, array_append(done.spans, struct(done.at + length(p.head) AS start, length(p.body) AS length)), done.spans) AS spans)).spans""")
    joined = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "")
    return pieces.select("conv_id", F.concat(joined, F.lit(END)).alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted conversation: an array of (role, text)."""
    blocks = F.slice(F.split(formatted, r"<\|start\|>"), F.lit(2), F.size(F.split(formatted, r"<\|start\|>")))

    def block_turns(block: Column) -> Column:
        parts = F.split(block, r"<\|message\|>")
        texts = F.split(F.replace(parts[1], F.lit(END), F.lit("")), r"<\|next\|>")
        return F.transform(texts, lambda t: F.struct(unescape(parts[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, block_turns))


def read_learned(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, in order, as it was before formatting."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")
