"""Text expressions shared by the operators: ASCII folding, words and lines.

All of them are built-in expressions, so plans that use them stay in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
#: Runs of ASCII characters that are neither letters nor digits.
NON_ALNUM_RUN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is.

    Pure ASCII text takes the plain ``lower``, which is many times faster than ``translate``.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    pieces = F.size(F.split(text, SPACE_RUN)).cast("long")
    edges = F.substring(text, 1, 1).isin(*SPACES).cast("long") + F.substring(text, -1, 1).isin(*SPACES).cast("long")
    return F.when(text.isNull() | (text == ""), F.lit(0)).otherwise(pieces - edges).cast("long")


def lines(text: Column) -> Column:
    """The text split at line feeds; null and empty text are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")
