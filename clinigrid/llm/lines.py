"""Drop lines that follow a template shared by many documents, such as notices and menus.

Lines go through a tree of fixed depth, as log parsers do (He et al., "Drain: An Online Log
Parsing Approach with Fixed Depth Tree", ICWS 2017): first by their number of words, then by
their leading words. Words with digits are variable fields. The rest of the line may hold one
more field: it is cut into five sections, and a template leaves one of them open. Lines of one
template thus agree in four fifths of their words. A template is a hash, so templates are
counted by an ordinary aggregation instead of comparing lines with each other.

Most templates occur in one text only. A first pass finds those in two texts or more; a second one
takes up only their lines. Whole texts move once, and only those that change.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.llm.passages import CACHED, STRETCHES, repeated_stretches, without
from clinigrid.llm.sieve import passes, passing, sieve_of
from clinigrid.llm.words import BASE, INVERSE, chunks, hashed_words, mix, powers, ship_by_value, unused
from clinigrid.session import checkpointed

LEADING = 3
SECTIONS = 5


def _templates(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of every line's templates, and where its words begin and end among all words."""
    words, bounds = hashed_words(lines, fields=True)
    first, count = bounds[:-1], np.diff(bounds)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(BASE, len(words)), out=sums[1:])
    shift = powers(INVERSE, len(words) + 1)[first]
    head = np.minimum(count, LEADING)
    keys = np.empty((len(lines), SECTIONS), np.uint64)
    for k in range(SECTIONS):
        low, high = (first + head + (count - head) * j // SECTIONS for j in (k, k + 1))
        rest = (sums[bounds[1:]] - sums[high] + sums[low] - sums[first]) * shift
        opened = np.where(high > low, k + 1, 0).astype(np.uint64)  # an empty section: the whole line
        keys[:, k] = mix(rest ^ mix(count.astype(np.uint64) * np.uint64(8) + opened))
    return keys, bounds


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lines of some texts (cut at newlines), and where each text begins and ends among them."""
    lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    return lines.flatten(), np.append(0, np.cumsum(lines.value_lengths().to_numpy()))


def line_templates(text: Column) -> Column:
    """The hashes of the templates of all lines of a text."""
    @F.arrow_udf("array<long>")
    def of(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.list_(pa.int64()))]
        for part in chunks(texts, CACHED):
            lines, ends = _lines(part)
            keys, bounds = _templates(lines)
            filled = np.diff(bounds) > 0
            ends = np.append(0, np.cumsum(filled))[ends] * SECTIONS
            out.append(pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(keys[filled].ravel().view(np.int64))))
        return pa.concat_arrays(out)

    return of(text)


def _lines_of(text: Column, likely: Broadcast) -> Column:
    """Rows for the templates that pass the sieve ``likely``: ``key``, number of the ``line``, and the
    places where its words ``begin`` and ``end`` in the text."""
    @F.arrow_udf("array<struct<key:long,line:int,begin:int,end:int>>")
    def of(texts: pa.Array) -> pa.Array:
        names = ["key", "line", "begin", "end"]
        out = [pa.array([], pa.list_(pa.struct([("key", pa.int64()), *[(name, pa.int32()) for name in names[1:]]])))]
        for part in chunks(texts, CACHED):
            lines, ends = _lines(part)
            keys, bounds = _templates(lines)
            line, section = np.nonzero(passing(likely, keys) & (np.diff(bounds) > 0)[:, None])
            start = np.repeat(ends[:-1], np.diff(ends))[line]  # the first line of the same text
            places = [line - start, bounds[line] - bounds[start], bounds[line + 1] - bounds[start]]
            rows = pa.StructArray.from_arrays(
                [pa.array(keys[line, section].view(np.int64)), *[pa.array(p.astype(np.int32)) for p in places]], names)
            out.append(pa.ListArray.from_arrays(pa.array(np.searchsorted(line, ends).astype(np.int32)), rows))
        return pa.concat_arrays(out)

    return of(text)


def _recurring(texts: DataFrame, min_texts: int, cut: DataFrame | None) -> DataFrame:
    """For every text (``copy`` is its hash) the numbers of its ``lines`` to drop."""
    keys = texts.select("copy", F.explode(line_templates(F.col("text"))).alias("key")).groupBy("key").agg(
        F.min("copy").alias("first"), F.max("copy").alias("last")).filter(F.lit(min_texts < 2) | F.expr("first < last"))
    rows = texts.select("copy", F.inline(_lines_of(F.col("text"), sieve_of(keys, "key"))))
    if cut is not None:
        rows = rows.join(cut, "copy", "left").filter(
            "stretches is null or not exists(stretches, s -> s.begin < end and s.end > begin)")
    rows = checkpointed(rows.select("copy", "line", "key").distinct())
    often = rows.select("copy", "key").distinct().groupBy("key").count().filter(F.col("count") >= min_texts)
    return rows.join(often, "key", "left_semi").groupBy("copy").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(docs: DataFrame, min_texts: int = 10, text_col: str = "text", dropped_col: str = "lines_dropped",
                         passages: bool = False) -> DataFrame:
    """``docs`` with the recurring lines taken out of ``text_col``, and how many they were.

    A line goes if one of its templates occurs in at least ``min_texts`` different texts;
    copies of a text count once, so that a document does not vanish for having copies. Lines
    without a letter or digit stay. Null texts stay null.

    With ``passages``, every passage of 50 words or more is also left in only one of the different texts
    that have it, wherever its lines break. Lines that lose words to this neither count nor go as
    recurring lines, so that of near copies one keeps its lines.
    """
    copy, stretches, lines = (unused(docs, name) for name in ("_copy", "_stretches", "_lines"))
    texts = docs.select(F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text"))
    cut = checkpointed(repeated_stretches(texts)) if passages else None
    found = _recurring(texts, min_texts, cut)
    found = found.join(cut, "copy", "full") if passages else found.withColumn("stretches", F.lit(None).cast(STRETCHES))
    found = checkpointed(found.select(F.col("copy").alias(copy), F.col("stretches").alias(stretches), F.col("lines").alias(lines)))
    keyed, changes = docs.withColumn(copy, F.xxhash64(text_col)), passes(sieve_of(found, copy), F.col(copy))
    changed = keyed.filter(changes).join(found, copy, "left").select(
        *[without(F.col(c), F.col(stretches), F.col(lines)).alias(c) if c == text_col else c for c in docs.columns if c != dropped_col],
        F.coalesce(F.array_size(lines), F.lit(0)).alias(dropped_col))
    return changed.unionByName(keyed.filter(~changes).select(
        *[c for c in docs.columns if c != dropped_col], F.lit(0).alias(dropped_col)))


ship_by_value(__name__)
