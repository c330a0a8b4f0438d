"""Splitting of cells that list several serial numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinigrid.functions.text import _col, strip

# Delimiters inside one space-separated word, by priority: a word is split on the
# first of these that it contains, and only on that one.
WORD_DELIMITERS = (":", "//", "/")


def _split_word(word: Column) -> Column:
    expr = None
    for delim in WORD_DELIMITERS:
        branch = F.split(word, delim, -1)
        cond = F.instr(word, delim) > 0
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return expr.otherwise(F.array(word))


def split_serials(c: Column | str) -> Column:
    """List of serials in a cell: null gives ``[]``.

    The text is split on the ASCII space, each word on one delimiter (see
    :data:`WORD_DELIMITERS`); each part is stripped, loses one trailing dot, and empty
    parts are dropped. Order and repeats are kept; hyphens and commas never split.
    """
    c = _col(c)
    words = F.split(c, " ", -1)
    parts = F.flatten(F.transform(words, _split_word))
    cleaned = F.transform(parts, lambda p: F.regexp_replace(strip(p), r"\.$", ""))
    out = F.filter(cleaned, lambda p: p != "")
    return F.when(c.isNull(), F.array().cast("array<string>")).otherwise(out)
