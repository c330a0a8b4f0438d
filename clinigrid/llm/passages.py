"""Find long passages that another text has as well, and keep one occurrence of each.

A passage is a run of 50 words, wherever its lines break (Lee et al., "Deduplicating Training
Data Makes Language Models Better", ACL 2022). Comparing all runs of all texts would shuffle a
row per word. So neighbouring runs travel in one row, under the least hash of the shorter runs
in them, as k-mers do under their minimizers (Roberts et al., "Reducing storage requirements for
biological sequence comparison", 2004). Equal runs have equal keys, so none is missed. The keys are
compared first, without their runs; only rows whose key occurs in two texts are then opened.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.llm.sieve import passing, sieve_of
from clinigrid.llm.words import chunks, hashed_words, least, runs, ship_by_value, unused
from clinigrid.session import checkpointed

PASSAGE = 50
PART = 13  # words of the shorter runs
WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")  # the words that ``hashed_words`` counts
CACHED = 1 << 17  # bytes of text hashed together; their running sums stay in a processor's cache
STRETCHES = "array<struct<begin:int,end:int>>"


def _neighbours(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Passages of some texts: the text of each, its place there and among all words, its key; where a
    text or key begins in that list, with its length at the end; and the hashes of all words."""
    words, bounds = hashed_words(texts)
    key = least(runs(words, PART), PASSAGE - PART + 1) if len(words) >= PASSAGE else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))[:len(key)]
    at = np.flatnonzero(np.arange(len(key)) + PASSAGE <= bounds[owner + 1])  # within one text
    key, owner = key[at], owner[at]
    new = np.flatnonzero(np.append(True, (np.diff(key) != 0) | (np.diff(owner) != 0))[:len(at)])
    return owner, at - bounds[owner], at, key, np.append(new, len(at)), words


def _keys(text: Column) -> Column:
    """The keys of all passages of a text."""
    @F.arrow_udf("array<long>")
    def of(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.list_(pa.int64()))]
        for part in chunks(texts, CACHED):
            owner, _, _, key, new, _ = _neighbours(part)
            ends = np.searchsorted(owner[new[:-1]], np.arange(len(part) + 1)).astype(np.int32)
            out.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(key[new[:-1]].view(np.int64))))
        return pa.concat_arrays(out)

    return of(text)


def _passages(text: Column, likely: Broadcast) -> Column:
    """Rows of neighbouring passages whose key passes the sieve ``likely``: ``key``, the ``place`` of the
    first (in words), and a hash of each."""
    kind = pa.struct([("key", pa.int64()), ("place", pa.int32()), ("hashes", pa.list_(pa.int32()))])

    @F.arrow_udf("array<struct<key:long,place:int,hashes:array<int>>>")
    def of(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.list_(kind))]
        for part in chunks(texts, CACHED):
            owner, place, at, key, new, words = _neighbours(part)
            wanted = passing(likely, key[new[:-1]])
            first, count = new[:-1][wanted], np.diff(new)[wanted]
            opened = runs(words, PASSAGE)[at[np.repeat(wanted, np.diff(new))]]
            hashes = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)).astype(np.int32)),
                                              pa.array((opened >> np.uint64(32)).astype(np.uint32).view(np.int32)))
            rows = pa.StructArray.from_arrays(
                [pa.array(key[first].view(np.int64)), pa.array(place[first].astype(np.int32)), hashes], fields=list(kind))
            ends = np.searchsorted(owner[first], np.arange(len(part) + 1)).astype(np.int32)
            out.append(pa.ListArray.from_arrays(pa.array(ends), rows).cast(pa.list_(kind)))
        return pa.concat_arrays(out)

    return of(text)


def _stretches(places: Column) -> Column:
    """The words of the passages that begin at these places, as stretches that do not touch."""
    @F.arrow_udf(STRETCHES)
    def of(lists: pa.Array) -> pa.Array:
        out = []
        for places in lists:
            at = np.sort(places.values.to_numpy())
            new = np.flatnonzero(np.append(True, np.diff(at) > PASSAGE))
            last = at[np.append(new[1:], len(at)) - 1]
            out.append([{"begin": a, "end": b} for a, b in zip(at[new].tolist(), (last + PASSAGE).tolist())])
        return pa.array(out, pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))

    return of(places)


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """For every text (``copy`` is its hash, ``text`` the text itself) that must give up passages, the
    ``stretches`` of its words that they cover: all passages that a text with a lesser hash has too."""
    def shared(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(F.min("copy").alias("first"), F.max("copy").alias("last")).filter("first < last").drop("last")

    keys = checkpointed(shared(texts.select("copy", F.explode(_keys(F.col("text"))).alias("key"))).select("key"))
    rows = texts.select("copy", F.inline(_passages(F.col("text"), sieve_of(keys, "key"))))
    likely = checkpointed(rows.join(keys, "key", "left_semi"))
    opened = likely.select("copy", "key", "place", F.posexplode("hashes").alias("nth", "hash")).select(
        "copy", F.xxhash64("key", "hash").alias("key"), (F.col("place") + F.col("nth")).alias("place"))
    return opened.join(shared(opened), "key").filter("copy > first").groupBy("copy").agg(
        F.collect_set("place").alias("places")).select("copy", _stretches(F.col("places")).alias("stretches"))


def cut(text: str, stretches: list[tuple[int, int]], dropped: set[int] = frozenset()) -> str:
    """The text without these stretches of words and without the lines with these numbers (from 0);
    lines left without a word by a stretch go as well."""
    gone = {k for begin, end in stretches for k in range(begin, end)}
    lines, n = [], 0
    for number, line in enumerate(text.split("\n")):
        words = list(WORD.finditer(line)) if gone else []
        kept = [n + k not in gone for k in range(len(words))]
        n += len(words)
        if number in dropped:
            continue
        if all(kept):
            lines.append(line)
        elif any(kept):  # every word takes the signs after it along
            ends = [w.start() for w in words[1:]] + [len(line)]
            lines.append(line[:words[0].start()] + "".join(
                line[w.start():end] for w, end, stays in zip(words, ends, kept) if stays).rstrip())
    return "\n".join(lines)


def without(text: Column, stretches: Column, dropped: Column) -> Column:
    """:func:`cut` for columns; ``stretches`` and ``dropped`` may be null."""
    @F.arrow_udf("string")
    def of(texts: pa.Array, found: pa.Array, lines: pa.Array) -> pa.Array:
        return pa.array([cut(t.as_py(), [(s["begin"], s["end"]) for s in f.as_py() or ()], set(d.as_py() or ()))
                         if f.is_valid or d.is_valid else t.as_py() for t, f, d in zip(texts, found, lines)], pa.string())

    return of(text, stretches, dropped)


def drop_repeated_passages(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every passage of 50 words or more left in one of the different texts that have it.

    Copies of a whole text are treated alike: a passage stays in all copies of the text that
    keeps it. Case and signs between words do not matter. Null texts stay null.
    """
    copy, gone = unused(docs, "_copy"), unused(docs, "_gone")
    found = repeated_stretches(docs.select(F.xxhash64(text_col).alias("copy"), F.col(text_col).alias("text")))
    return docs.withColumn(copy, F.xxhash64(text_col)).join(
        found.select(F.col("copy").alias(copy), F.col("stretches").alias(gone)), copy, "left").select(
        *[without(F.col(c), F.col(gone), F.lit(None).cast("array<int>")).alias(c) if c == text_col else c for c in docs.columns])


ship_by_value(__name__)
