"""Splitting text into whitespace-separated tokens, keeping case and punctuation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: every Unicode space separator (category Z), tab, line feed, 0x0B, form feed,
# carriage return, the information separators 0x1C to 0x1F, and next line 0x85.
WHITESPACE = r"[\p{Z}\t\n\x0B\f\r\x1C-\x1F\x85]+"


def tokens(line: Column) -> Column:
    """The non-empty maximal runs of non-white-space characters of ``line``, in order."""
    return F.filter(F.split(line, WHITESPACE, -1), lambda t: t != "")


def stripped(text: Column) -> Column:
    """``text`` without white space of any kind at its start and end."""
    return F.regexp_replace(text, rf"^{WHITESPACE}|{WHITESPACE}$", "")
