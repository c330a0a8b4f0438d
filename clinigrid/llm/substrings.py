"""Cut long runs of words that an earlier document has as well, found with suffix trees.

A suffix begins at every word; two suffixes that agree in their first 50 words are a repeat. The
suffixes are sorted into trees that are cut off at that depth. As in disk-based suffix trees (Hunt,
Atkinson and Irving, VLDB 2001; Mansour et al., "ERA", VLDB 2011), a tree is divided by prefixes of
varying length: a prefix that more suffixes share than fit in memory is lengthened until its subtree
fits. The deep internal nodes of a subtree are the repeats.

Most suffixes repeat nothing. A suffix is put into a tree only if the least hash of the 13-word runs
in its first 50 words, which all its repeats have too, occurs in two documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.llm.words import VISIBLE_BYTE, chunks, hashed_words, least, runs, ship_by_value, unused
from clinigrid.session import checkpointed

LENGTH = 50  # words of the shortest repeat
RUN = 13  # words of the runs by which possible repeats are found
STEP = 17  # words of a tree's first two edges; the last one goes on to the 50th word
EDGES = 2
GROUP_ROWS = 200_000  # suffixes whose subtrees are built together


def _suffixes(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Words of some texts, and for every suffix of 50 words or more: its text, its place among all
    words, its place in the text, and the least hash of its runs."""
    words, bounds = hashed_words(texts, unchanged=True)
    if len(words) < LENGTH:
        return words, *[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64)
    at = np.arange(len(words) - LENGTH + 1)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))[:len(at)]
    own = at + LENGTH <= bounds[owner + 1]
    return words, owner[own], at[own], (at - bounds[owner])[own], least(runs(words, RUN), LENGTH - RUN + 1)[own]


def _keys(text: Column) -> Column:
    """The least hashes of all suffixes of a text."""
    @F.arrow_udf("array<long>")
    def of(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.list_(pa.int64()))]
        for part in chunks(texts):
            _, owner, _, _, key = _suffixes(part)
            new = np.flatnonzero(np.append(True, (np.diff(key) != 0) | (np.diff(owner) != 0))[:len(key)])
            ends = np.searchsorted(owner[new], np.arange(len(part) + 1)).astype(np.int32)
            out.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(key[new].view(np.int64))))
        return pa.concat_arrays(out)

    return of(text)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The suffixes of texts whose least hash is among the text's ``keys``: ``doc``, ``place`` and the
    ``path`` from the root of the tree."""
    for batch in batches:
        docs, keys, done = batch["doc"].to_numpy(), batch["keys"], 0
        for part in chunks(batch["text"]):
            words, owner, at, place, key = _suffixes(part)
            wanted = keys.slice(done, len(part))
            pairs = np.repeat(np.arange(len(part)), wanted.value_lengths().to_numpy()), wanted.flatten().to_numpy().view(np.uint64)
            found = np.isin(_joined(owner, key), _joined(*pairs))
            at, owner = at[found], owner[found]
            path = np.zeros(len(at), [("edges", ">u4", EDGES), ("whole", ">u8")])
            if len(at):
                edges = (runs(words, STEP) >> np.uint64(32)).astype(np.uint32)
                path["edges"] = edges[at[:, None] + STEP * np.arange(EDGES)]
                path["whole"] = runs(words, LENGTH)[at]
            ends = pa.array(np.arange(len(at) + 1, dtype=np.int32) * path.itemsize)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[done:done + len(part)][owner]), pa.array(place[found].astype(np.int32)),
                 pa.Array.from_buffers(pa.binary(), len(at), [None, ends.buffers()[1], pa.py_buffer(path.tobytes())])],
                ["doc", "place", "path"])
            done += len(part)


def _joined(owner: np.ndarray, key: np.ndarray) -> np.ndarray:
    return key ^ (owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def repeats_in_subtrees(suffixes: pa.Table) -> pa.Table:
    """Suffixes under a deep node that also has a suffix of an earlier document.

    The sorted suffixes and the edges that neighbours have in common are the tree: a node is a
    stretch of suffixes with so many common edges, a deep node one where all are common.
    """
    path = np.frombuffer(b"".join(suffixes["path"].to_pylist()), [("edges", ">u4", EDGES), ("whole", ">u8")])
    edges = np.column_stack([path["edges"], path["whole"]]).astype(np.uint64)
    docs = suffixes["doc"].to_numpy()
    order = np.lexsort((docs, *edges.T[::-1]))
    edges, docs = edges[order], docs[order]
    common = np.logical_and.accumulate(edges[1:] == edges[:-1], axis=1).sum(1)
    node = np.cumsum(np.append(0, common <= EDGES))
    first = docs[np.searchsorted(node, np.arange(node[-1] + 1))]
    return suffixes.select(["doc", "place"]).take(pa.array(order[docs > first[node]]))


def _repeats(suffixes: DataFrame, groups: int, group_rows: int) -> DataFrame:
    """``doc`` and ``place`` of every suffix that repeats one of an earlier document.

    Prefixes are dealt to ``groups``. In groups that get too large they are lengthened by an edge and
    dealt again.
    """
    found, rest = [], suffixes
    for edges in range(1, EDGES + 1):
        rest = rest.withColumn("group", F.pmod(F.xxhash64(F.substring("path", 1, 4 * edges)), F.lit(groups)))
        large = checkpointed(rest.groupBy("group").count().filter(F.col("count") > 2 * group_rows).select("group"))
        last = large.isEmpty()
        small = rest if last else rest.join(large, "group", "left_anti")
        found.append(small.groupBy("group").applyInArrow(lambda group: repeats_in_subtrees(group), "doc long, place int"))
        if last:
            break
        rest = rest.join(large, "group", "left_semi").drop("group")
    else:  # many suffixes share all edges but the last: their deep nodes are plain groups of one path
        nodes = rest.groupBy("path").agg(F.min("doc").alias("first"))
        found.append(rest.join(nodes, "path").filter("doc > first").select("doc", "place"))
    return reduce(DataFrame.unionByName, found)


def without_runs(text: bytes, places: np.ndarray) -> bytes:
    """The text without the 50 words from each of these places on, and without the white space after them."""
    visible = VISIBLE_BYTE[np.frombuffer(text, np.uint8)]
    starts = np.append(np.flatnonzero(visible & ~np.append(False, visible[:-1])), len(text))
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, places, 1)
    np.add.at(change, places + LENGTH, -1)
    gone = np.cumsum(change) > 0
    edges = starts[np.flatnonzero(np.diff(np.append(False, gone)))]  # begin and end of every stretch to cut
    kept = np.append(0, edges).tolist() + [len(text)]
    return b"".join(text[a:b] for a, b in zip(kept[::2], kept[1::2]))


def _cut(text: Column, places: Column) -> Column:
    @F.arrow_udf("string")
    def of(texts: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array([without_runs(t.as_buffer().to_pybytes(), p.values.to_numpy()).decode() for t, p in zip(texts, found)],
                        pa.string())

    return of(text, places)


def drop_repeats(docs: DataFrame, summary: Callable[[Column], Column] = lambda text: text, group_rows: int = GROUP_ROWS,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words of every run of 50 that a document with a smaller id has too.

    Words are whatever stands between ASCII white space, unchanged. Runs are judged on the given
    texts, not on what is left of them. A later copy of a whole text of 50 words or more becomes empty;
    shorter texts and null texts stay as they are. A document without an id neither loses words nor
    takes any from others. Of different texts with one id, an arbitrary one counts as the earlier.

    With ``summary``, the text column holds that function of the text that is left. It is computed where
    a text is read, so whole texts need not be moved for it.
    """
    copy, first, left, cut_here = (unused(docs, name) for name in ("_copy", "_first", "_left", "_cut"))
    keyed = docs.withColumn(copy, F.unhex(F.md5(text_col)))
    read = keyed.select(F.col(id_col).alias("id"), F.col(copy).alias("copy"), F.col(text_col).alias("text")).filter("id is not null")
    # One row per distinct text with a suffix, numbered in the order of their ids.
    texts = checkpointed(read.select("id", "copy", _keys(F.col("text")).alias("keys")).filter(F.size("keys") > 0).groupBy("copy").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.first("keys").alias("keys")).orderBy("first", "copy"))
    texts = texts.withColumn("doc", F.monotonically_increasing_id())
    keys = texts.select("doc", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).filter("a < b").select("key")
    likely = keys.join(shared, "key", "left_semi").groupBy("doc").agg(F.collect_set("key").alias("keys")).join(
        texts.select("doc", "copy", F.col("first").alias("id")), "doc")
    opened = checkpointed(read.join(likely, ["copy", "id"]).select("copy", "doc", "text", "keys"))
    words = (opened.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 8  # about
    found = _repeats(opened.select("doc", "text", "keys").mapInArrow(_paths, "doc long, place int, path binary"),
                     1 + words // group_rows, group_rows).groupBy("doc").agg(F.collect_set("place").alias("places"))
    cut = opened.select("copy", "doc", "text").join(found, "doc").dropDuplicates(["doc"]).select(
        "copy", summary(_cut(F.col("text"), F.col("places"))).alias(left), F.lit(True).alias("cut"))
    changed = texts.select("copy", "first", "last").join(cut, "copy", "left").filter("cut or last > first").select(
        F.col("copy").alias(copy), F.col("first").alias(first), F.col("cut").alias(cut_here), left)
    own = F.when(F.col(id_col) > F.col(first), summary(F.lit(""))).when(F.col(id_col).isNotNull() & F.col(cut_here), F.col(left)).otherwise(
        F.col(text_col))
    summed = keyed.withColumn(text_col, summary(F.col(text_col)))
    return summed.join(changed, copy, "left").select(*[own.alias(c) if c == text_col else c for c in docs.columns])


ship_by_value(__name__)
