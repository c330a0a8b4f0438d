"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Pairs are found with the pigeonring principle (Qin and Xiao, "Pigeonring: A Principle for
Faster Thresholded Similarity Search", VLDB 2018). Cut two fingerprints into ``m``
segments on a ring. If they differ in at most ``d`` bits, some segment starts a chain
whose first ``l`` segments together differ in at most ``l * d / m`` bits, for every ``l``.
While that budget is below one bit the segments are equal, which gives the join key; the
longer chains prune the candidates, and the whole distance decides.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinigrid.llm.words import ship_by_value
from clinigrid.operators.components import connected_components
from clinigrid.session import checkpointed

BITS = 64
SEED = 42


def simhash(text: bytes | None, width: int = 3) -> int:
    """Fingerprint of a text's ``width``-word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(hashes), 1 << 14):
        part = hashes[k:k + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint16)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, width: int = 3) -> Column:
    """:func:`simhash` of a column of whole texts, as a signed 64-bit number."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_buffer() and t.as_buffer().to_pybytes(), width) for t in texts], pa.int64())

    return of(text)


def _mask(start: int, length: int, segments: int) -> int:
    """Bits of ``length`` segments from ``start`` on around the ring, as a signed number."""
    edge = [BITS * k // segments for k in range(segments + 1)]
    bits = sum(((1 << edge[k % segments + 1]) - (1 << edge[k % segments])) for k in range(start, start + length))
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def near_fingerprints(prints: DataFrame, max_distance: int, col: str = "fingerprint") -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints at most ``max_distance`` bits apart.

    ``prints`` holds each fingerprint once. A pair may come more than once.
    """
    segments = 2 * max_distance + 1  # the longest join key: two equal segments
    budget = [length * max_distance // segments for length in range(segments + 1)]
    equal = max(length for length, most in enumerate(budget) if not most)
    keyed = prints.select(F.col(col).alias("x"), F.posexplode(F.array(*[
        F.col(col).bitwiseAND(F.lit(_mask(s, equal, segments))) for s in range(segments)])).alias("start", "key"))
    apart = F.col("a").bitwiseXOR(F.col("b"))
    chain = F.bit_count(apart) <= max_distance
    for length in range(equal + 1, segments):
        masks = F.element_at(F.array(*[F.lit(_mask(s, length, segments)) for s in range(segments)]), F.col("start") + 1)
        chain = chain & (F.bit_count(apart.bitwiseAND(masks)) <= budget[length])
    left, right = keyed.withColumnRenamed("x", "a"), keyed.withColumnRenamed("x", "b")
    return left.join(right, ["start", "key"]).filter((F.col("a") < F.col("b")) & chain).select("a", "b")


def near_duplicates(docs: DataFrame, max_distance: int = 2, width: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (long) and ``component``.

    Documents link when their fingerprints differ in at most ``max_distance`` bits;
    ``component`` is the smallest id reachable through links. Texts without words, nulls
    included, share fingerprint 0 and are linked like any other. Rows with a null id get a
    null component unless their fingerprint also has a document with an id.
    """
    # Copies of a text meet in one fingerprint, so a group of any size is one node.
    prints = checkpointed(docs.select(F.col(id_col), fingerprint(F.col(text_col), width).alias("fingerprint")))
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")))
    pairs = near_fingerprints(nodes.filter(F.col("first").isNotNull()), max_distance)
    first = nodes.select(F.col("fingerprint"), "first")
    edges = pairs.join(first.toDF("a", "_a"), "a").join(first.toDF("b", "_b"), "b").select(
        F.col("_a").alias("a"), F.col("_b").alias("b"))
    found = connected_components(edges).withColumnRenamed("node", "first")
    classes = nodes.join(found, "first", "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component"))
    return prints.join(classes, "fingerprint").select(id_col, "fingerprint", "component")


def drop_near_duplicates(docs: DataFrame, max_distance: int = 2, width: int = 3,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one document of every group of near duplicates: the one with the smallest id.

    Columns are unchanged. Rows without an id are kept, since nothing tells them apart; of
    rows that repeat a kept id one is kept.
    """
    found = checkpointed(near_duplicates(docs, max_distance, width, id_col, text_col))
    gone = found.filter(F.col(id_col) != F.col("component")).select(id_col).distinct()
    kept = docs.join(gone, id_col, "left_anti").select(*docs.columns)
    again = found.filter(F.col(id_col).isNotNull()).groupBy(id_col).count().filter("count > 1").select(id_col)
    if again.isEmpty():
        return kept
    repeated = kept.join(again, id_col, "left_semi").select(*docs.columns).dropDuplicates([id_col])
    return kept.join(again, id_col, "left_anti").select(*docs.columns).unionByName(repeated)


ship_by_value(__name__)
