"""Hard negatives for contrastive training: vectors of another label that score nearly as well
as an anchor's positives, with exact integer scores.

Scores are inner products of whole numbers, taken for many rows at once by Kronecker
substitution: one component of all rows of a chunk is raised to be non-negative and packed into
the fields of one wide integer. An anchor multiplies each of these integers once by its own
component; the sum holds the scores of all rows in its fields, which are wide enough never to
run over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinigrid.llm.words import ship_by_value
from clinigrid.session import checkpointed

LARGEST = 1 << 24  # whole-number components stay below; 64-bit fields then hold 16,384 products
FIELDS = 256  # rows packed into one integer
TEAM = 256  # anchors scored together


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner product of every anchor with every row; both are whole numbers, one vector a line."""
    lift_a, lift_r = -min(0, int(anchors.min(initial=0))), -min(0, int(rows.min(initial=0)))
    raised_a, raised_r = anchors + lift_a, rows + lift_r
    most = anchors.shape[1] * int(raised_a.max(initial=0)) * int(raised_r.max(initial=0))
    field = "<u4" if most < 1 << 32 else "<u8"
    size = int(field[-1]) * len(rows)
    wide = [int.from_bytes(component.astype(field).tobytes(), "little") for component in raised_r.T]
    sums = (sum(map(int.__mul__, own, wide)) for own in raised_a.tolist())
    found = np.frombuffer(b"".join(s.to_bytes(size, "little") for s in sums), field).reshape(len(anchors), len(rows))
    # (a + lift_a)(r + lift_r) summed, less everything but the products a * r
    extra = lift_r * anchors.sum(1)[:, None] + lift_a * rows.sum(1) + anchors.shape[1] * lift_a * lift_r
    return found.astype(np.int64) - extra


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    lists = column.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _scored(anchors: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Every anchor's position with its scores over all rows."""
    own, others = _matrix(anchors["parts"]), _matrix(rows["parts"])
    for start in range(0, len(own), TEAM):
        team = own[start:start + TEAM]
        scores = np.concatenate([packed_scores(team, others[k:k + FIELDS]) for k in range(0, len(others), FIELDS)], axis=1)
        yield from enumerate(scores, start)


def _first_positives(anchors: pa.Table, rows: pa.Table, count: int) -> pa.Table:
    """The best ``count`` rows of this block for every anchor, but for the anchor itself."""
    rows = rows.sort_by("id")
    ids, names, out = rows["id"].to_numpy(), anchors["id"].to_numpy(), []
    for k, scores in _scored(anchors, rows) if len(anchors) and len(rows) else ():
        best = np.argsort(-scores, kind="stable")[:count + 1]
        best = best[ids[best] != names[k]][:count]
        out.append((np.full(len(best), names[k]), ids[best], scores[best]))
    return _table(out, ["anchor", "positive", "score"])


def _first_negatives(anchors: pa.Table, rows: pa.Table, count: int, low: int, high: int) -> pa.Table:
    """The best ``count`` rows of this block in the band below every positive of every anchor."""
    rows = rows.sort_by("id")
    ids, names, out = rows["id"].to_numpy(), anchors["id"].to_numpy(), []
    labels = rows["label"].combine_chunks().dictionary_encode()
    codes, known = labels.indices.to_numpy(), {v: k for k, v in enumerate(labels.dictionary.to_pylist())}
    own, positives = anchors["label"].to_pylist(), anchors["positives"].to_pylist()
    for k, scores in _scored(anchors, rows) if len(anchors) and len(rows) else ():
        order = np.argsort(-scores, kind="stable")
        order = order[codes[order] != known.get(own[k], -1)]
        ranked = scores[order]
        for positive in positives[k]:
            fit = (low * positive["score"] <= 100 * ranked) & (100 * ranked <= high * positive["score"])
            best = order[np.flatnonzero(fit)[:count]]
            out.append((np.full(len(best), names[k]), np.full(len(best), positive["id"]),
                        np.full(len(best), positive["score"]), ids[best], scores[best]))
    return _table(out, ["anchor", "positive", "positive_score", "negative", "negative_score"])


def _table(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def _compare(anchors: DataFrame, rows: DataFrame, keys: list[str], search, schema: str, block_rows: int) -> DataFrame:
    """``search`` over all anchors and all rows that agree in ``keys``, block by block.

    No block holds more than about ``block_rows`` rows or anchors, whatever the size of a key.
    """
    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / block_rows).alias(name))

    sizes = blocks(anchors, "_teams").join(blocks(rows, "_blocks"), keys)
    part, met = [*keys, "_team", "_block"], lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    left = anchors.join(sizes, keys).withColumn("_team", F.pmod(F.xxhash64("id"), "_teams")).withColumn("_block", met("_blocks"))
    right = rows.join(sizes, keys).withColumn("_block", F.pmod(F.xxhash64("id"), "_blocks")).withColumn("_team", met("_teams"))
    right = right.toDF(*right.columns)  # columns of its own, though both sides come from one table
    return left.groupBy(*part).cogroup(right.groupBy(*part)).applyInArrow(search, schema)


def _best(found: DataFrame, group: list[str], score: str, name: str, count: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), name))
    return found.withColumn("rank", place).filter(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                   high: int = 90, scale: int = 256, block_rows: int = 10_000, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """One row per anchor, positive and negative: ``anchor``, ``positive``, ``rank``, ``negative``,
    ``positive_score`` and ``negative_score``.

    Components count as ``floor(scale * x)``. An anchor's positives are the ``positives`` other rows of
    its label that score highest with it. The negatives of a positive are the ``negatives`` highest rows of
    other labels that score between ``low`` and ``high`` percent of the positive. Ties go to the smaller id;
    fewer rows are returned where fewer exist. Every anchor meets every row.

    A row takes no part if its id, label, vector or any component is null, if a component is not finite or
    reaches ``LARGEST / scale`` in size, or if the vector is empty. Vectors of different lengths never meet.
    Ids are whole numbers; a row that repeats an anchor's id is not its positive.
    """
    parts = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    good = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector_col) > 0) & F.forall(
        vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < LARGEST / scale))
    rows = checkpointed(vectors.filter(good).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.size(vector_col).alias("length"),
        parts.alias("parts"), F.coalesce(is_anchor, F.lit(False)).alias("anchor")))
    anchors, rows = rows.filter("anchor").drop("anchor"), rows.drop("anchor")
    close = _compare(anchors, rows, ["label", "length"], lambda a, b: _first_positives(a, b, positives),
                     "anchor long, positive long, score long", block_rows)
    chosen = _best(close, ["anchor"], "score", "positive", positives).groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive").alias("id"), "score")).alias("positives"))
    found = _compare(checkpointed(anchors.join(chosen, "id")), rows, ["length"],
                     lambda a, b: _first_negatives(a, b, negatives, low, high),
                     "anchor long, positive long, positive_score long, negative long, negative_score long", block_rows)
    return _best(found, ["anchor", "positive"], "negative_score", "negative", negatives).select(
        "anchor", "positive", "rank", "negative", "positive_score", "negative_score")


ship_by_value(__name__)
