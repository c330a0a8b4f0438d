"""Shards of nearly equal size by range partitioning at sampled splitters.

Records get a 64-bit key: a hash of what should stay together, then a hash of the record.
Keys drawn with a chance in proportion to the record's size give the quantiles at which the
key space is cut into ranges. The ranges are measured exactly, overfull ones are subdivided,
and all are dealt to the shards, the largest first. A range is small enough for one task, so records
are numbered within ranges and no shard is ever gathered in one place.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinigrid.llm.words import ship_by_value, unused
from clinigrid.session import checkpointed

RANGES_PER_SHARD = 32
DRAWS_PER_RANGE = 8
GROUP_END = (1 << 32) - 1


def shard_key(group: Column, record: Column) -> Column:
    """Key whose upper half depends on ``group`` alone; nulls count as a value."""
    return F.shiftleft(F.shiftright(F.xxhash64(group), 32), 32).bitwiseOR(
        F.xxhash64(group, record).bitwiseAND(F.lit(GROUP_END)))


def _range_of(key: Column, splitters: np.ndarray) -> Column:
    """Number of the range that holds a key; a splitter is the last key of its range."""
    @F.arrow_udf("long")
    def of(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(splitters, keys.to_numpy(zero_copy_only=False), "left"))

    return of(key)


def _quantiles(keys: np.ndarray, weights: np.ndarray, pieces: int) -> np.ndarray:
    """Keys at which the drawn weight is cut into ``pieces`` equal parts."""
    order = np.argsort(keys, kind="stable")
    reached = np.cumsum(weights[order])
    cuts = np.searchsorted(reached, reached[-1] * np.arange(1, pieces) / pieces)
    return keys[order][cuts]


def _draw(sized: DataFrame, chance: Column, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys drawn with ``chance`` (over 1: always), and the weight that each stands for."""
    luck = F.shiftrightunsigned(F.xxhash64("key", F.lit(seed)), 11) / float(1 << 53)
    drawn = sized.withColumn("chance", chance).filter(luck < F.col("chance")).select(
        "key", F.greatest("chance", F.lit(1.0)).alias("weight")).toArrow()
    return drawn["key"].to_numpy(), drawn["weight"].to_numpy()


def find_splitters(sized: DataFrame, total: int, pieces: int, group_limit: int) -> tuple[np.ndarray, pa.Table]:
    """Splitters of ``sized(key, size)`` and the measured ranges (``range``, ``size``, ``n``).

    Cuts fall between groups. A range that holds more than twice its share, not counting its
    largest record, is cut again until it is small or one group; a group is cut only if it
    holds more than ``group_limit``, until no piece does or a piece has a single key.
    """
    keys, weights = _draw(sized, F.col("size") * (pieces * DRAWS_PER_RANGE / total), 0)
    splitters = np.unique(_quantiles(keys, weights, pieces) | GROUP_END) if len(keys) else np.zeros(0, np.int64)
    seed = 0
    while True:
        seed += 1
        placed = sized.withColumn("range", _range_of(F.col("key"), splitters))
        ranges = placed.groupBy("range").agg(
            F.sum("size").alias("size"), F.count("key").alias("n"), F.max("size").alias("largest"),
            F.min("key").alias("low"), F.max("key").alias("high")).toArrow().sort_by("range")
        over = []
        for r in ranges.to_pylist():
            one_group = r["low"] | GROUP_END == r["high"] | GROUP_END
            if r["low"] < r["high"] and r["size"] - r["largest"] > (group_limit if one_group else 2 * total / pieces):
                over.append((r, one_group, math.ceil(r["size"] * pieces / total)))
        if not over:
            return splitters, ranges
        rates = sized.sparkSession.createDataFrame(pa.table({
            "range": [r["range"] for r, _, _ in over], "rate": [DRAWS_PER_RANGE * parts / r["size"] for r, _, parts in over]}))
        keys, weights = _draw(placed.join(rates, "range"), F.col("size") * F.col("rate"), seed)
        new = []
        for r, one_group, parts in over:
            mine = (keys >= r["low"]) & (keys <= r["high"])
            cuts = _quantiles(keys[mine], weights[mine], parts) if mine.any() else keys[:0]
            if not one_group:  # before and after a drawn group, which sets a large one apart
                cuts = np.concatenate([(cuts & ~GROUP_END) - 1, cuts | GROUP_END])
            cuts = cuts[(cuts >= r["low"]) & (cuts < r["high"])]
            if not len(cuts):  # nothing drawn that divides it: halve its span, or split off its first group
                cuts = np.array([(r["low"] + r["high"]) // 2 if one_group else r["low"] | GROUP_END])
            new.append(cuts)
        splitters = np.unique(np.concatenate([splitters, *new]))


def fill_shards(sizes: np.ndarray, bundles: np.ndarray, shards: int) -> np.ndarray:
    """Shard of every range: the largest goes first, always to the emptiest shard.

    Ranges of one bundle stay together if they fit in an equal share of all.
    """
    _, first, bundle = np.unique(bundles, return_index=True, return_inverse=True)
    together = np.bincount(bundle, sizes, len(first)) <= sizes.sum() / shards
    # One item per bundle that stays together, one per range of the others.
    item = np.where(together[bundle], first[bundle], np.arange(len(sizes)))
    weight = np.bincount(item, sizes, len(sizes))
    held, into = [(0.0, k) for k in range(shards)], np.zeros(len(sizes), np.int64)
    items = np.unique(item)
    for k in items[np.argsort(-weight[items], kind="stable")].tolist():
        into[k] = held[0][1]
        heapq.heapreplace(held, (held[0][0] + float(weight[k]), held[0][1]))
    return into[item]


def into_shards(docs: DataFrame, group: Column, record: Column, size: Column, shards: int = 40,
                range_bytes: int = 128 << 20) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, 2... in each shard).

    ``size`` is a record's positive size in bytes; shards differ by little more than their
    largest record. Records of one ``group`` stay together unless the group is large for a
    shard. ``record`` tells the records of a group apart. Nulls count as values. Columns of
    ``docs`` named ``shard`` or ``slot`` are replaced.
    """
    sized = checkpointed(docs.select(shard_key(group, record).alias("key"), size.cast("long").alias("size")))
    total = sized.agg(F.sum("size")).first()[0] or 1
    pieces = max(shards * RANGES_PER_SHARD, math.ceil(total / range_bytes))
    group_limit = max(2 * total // pieces, min(total // (4 * shards), 2 * range_bytes))
    splitters, ranges = find_splitters(sized, total, pieces, group_limit)
    n, low, high = (ranges[c].to_numpy() for c in ("n", "low", "high"))
    # Ranges that are pieces of one large group follow each other.
    bundles = np.cumsum(np.append(True, low[1:] | GROUP_END != high[:-1] | GROUP_END))[:len(n)]
    shard = fill_shards(ranges["size"].to_numpy(), bundles, shards)
    order = np.argsort(shard, kind="stable")
    before = np.cumsum(n[order]) - n[order]
    first = np.empty_like(n)
    first[order] = before - before[np.searchsorted(shard[order], shard[order])] if len(n) else before
    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    key, place, nth, into, start = (unused(docs, c) for c in ("_key", "_range", "_nth", "_shard", "_first"))
    where = docs.sparkSession.createDataFrame(pa.table({place: ranges["range"], into: shard, start: first}))
    placed = docs.select(*kept, shard_key(group, record).alias(key)).withColumn(place, _range_of(F.col(key), splitters))
    counted = placed.withColumn(nth, F.row_number().over(Window.partitionBy(place).orderBy(key)))
    return counted.join(where, place).select(
        *kept, F.col(into).cast("int").alias("shard"), (F.col(start) + F.col(nth) - 1).alias("slot"))


ship_by_value(__name__)
